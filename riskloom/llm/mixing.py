"""Corpus sampling to match a target token distribution, in Spark SQL.

Targets are marginal: they are specified per dimension, such as source, language and topic, rather
than per combination. Iterative proportional fitting, or raking (Deming and Stephan 1940), rescales
the weight of each combination one dimension at a time until all targets are met. It runs on the
contingency table of token counts, so its cost is independent of the number of documents.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    aggregate,
    with_columns,
    literal,
    format_literals,
    select_columns,
    quoted,
)
from riskloom.llm.tables import MaterializeFn, pack_rows, scratch, stored, unpack_rows
from riskloom.operators.lookup import lookup_join_materialized

# Weights by value, or an exponent on the corpus distribution: 1 preserves it, 0 makes it uniform.
MixtureTarget = Mapping[str | None, float] | float

DEFAULT_TARGETS = {"source": 0.3, "lang": 0.7, "topic": 0.9}
TOKEN_FRACTION = 0.5
# Keywords used to assign a topic to each document.
TOPIC_KEYWORDS = {
    "legal": ("license", "licensed", "copyright", "rights", "court", "contract"),
    "technical": ("api", "key", "password", "secret", "token", "software", "server"),
    "contact": ("contact", "call", "mail", "email", "phone", "address"),
    "business": ("market", "price", "tax", "company", "revenue", "investment"),
    "science": ("research", "study", "experiment", "theory", "patient", "species"),
}
OTHER_TOPIC = "general"
# Contingency tables up to this size are raked in a single task, avoiding a shuffle per step.
CELLS_PER_TASK = 100_000

# Adds a ``margin`` column: the sum of an expression over all cells with the same value on an axis.
_MarginalFn = Callable[[DataFrame, str, int], DataFrame]
_SWEEPS_PER_JOB = 6
_MAX_WEIGHT = "1e100D"


def profile_documents(
    docs: DataFrame, topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add ``n_tokens`` (the number of alphanumeric runs in ``text``) and ``topic`` columns.

    The topic with the most distinct keyword matches is chosen, with ties going to the first listed.
    Documents with no matches get "general". Null text has zero tokens.
    """
    words = r"regexp_extract_all(lower(coalesce(text, '')), r'[\p{L}\p{M}\p{N}]+', 0) AS words"
    all_keywords = format_literals(
        keyword for keywords in topics.values() for keyword in keywords
    )
    tokenized = pack_rows(docs, words).selectExpr(
        "original",
        "size(words) AS n_tokens",
        f"array_intersect(words, array({all_keywords})) AS cues",
    )
    topic_scores = [
        f"struct(0 AS hits, 1 AS place, {literal(OTHER_TOPIC)} AS topic)"
    ] + [
        f"struct(size(array_intersect(cues, array({format_literals(keywords)}))) AS hits, "
        f"{-index} AS place, {literal(topic)} AS topic)"
        for index, (topic, keywords) in enumerate(topics.items())
    ]
    topic = f"array_max(array({', '.join(topic_scores)})).topic"
    return unpack_rows(tokenized, {"n_tokens": "bigint(n_tokens)", "topic": topic})


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, MixtureTarget] = DEFAULT_TARGETS,
    token_share: float = TOKEN_FRACTION,
    seed: int = 0,
    tolerance: float = 1e-6,
    max_sweeps: int = 120,
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``selected`` flag.

    ``docs`` must have ``doc_id``, ``n_tokens`` and the columns named in ``targets``, and is scanned
    twice. In expectation, the sample holds ``token_share`` of all tokens, distributed over the
    observed values according to the targets. Sampling is without replacement, so a value with too
    few tokens is included in full and falls short of its target. Raking stops when no probability
    changes by more than ``tolerance``, or after about ``max_sweeps`` sweeps.

    Null is treated as a regular value. Values missing from a target mapping and documents with no
    tokens have probability 0. The random draw is a hash of ``seed`` and the ID, so it is
    deterministic across runs and identical for rows that share an ID.
    """
    if not (targets and 0 < token_share <= 1):
        raise ValueError("name a target, and a share of tokens above 0 and at most 1")
    cell = f"array({', '.join(f'string({quoted(name)})' for name in targets)}) AS cell"
    rows = pack_rows(docs, "doc_id", "n_tokens", cell)
    with scratch(docs.sparkSession) as store:
        cells = store(
            aggregate(
                rows.filter("n_tokens > 0"), ["cell"], {"tokens": "sum(n_tokens)"}
            )
        )
        raked = _rake(
            cells, list(targets.values()), token_share, tolerance, max_sweeps, store
        )
        sampling_rates = stored(raked.selectExpr("cell", "least(weight, 1) AS chance"))
    probability = "IF(n_tokens > 0, coalesce(chance, 0), 0)"
    uniform_draw = f"shiftrightunsigned(xxhash64({seed}L, doc_id), 11) / {1 << 53}D"
    return unpack_rows(
        lookup_join_materialized(rows, sampling_rates, ["cell"]),
        {"probability": probability, "selected": f"{uniform_draw} < {probability}"},
    )


def _rake(
    cells: DataFrame,
    targets: Sequence[MixtureTarget],
    token_share: float,
    tolerance: float,
    max_sweeps: int,
    store: MaterializeFn,
) -> DataFrame:
    """Fit a ``weight`` for each cell. Capped at 1, it is the fraction of tokens to sample."""
    num_cells, total_tokens = cells.selectExpr("count(*)", "sum(tokens)").first()
    is_small = num_cells <= CELLS_PER_TASK
    add_marginal = (
        _add_marginal_single_partition
        if is_small
        else partial(_add_marginal_by_join, store)
    )
    sweeps_per_check = _SWEEPS_PER_JOB if is_small else 1

    cells = _add_token_targets(
        cells, targets, token_share * (total_tokens or 0), add_marginal
    )
    cells = with_columns(cells, {"weight": literal(float(token_share))})
    for _ in range(0, max_sweeps, sweeps_per_check):
        for _ in range(sweeps_per_check):
            cells = with_columns(cells, {"before": "least(weight, 1)"})
            for axis in range(len(targets)):
                with_marginals = add_marginal(cells, "tokens * least(weight, 1)", axis)
                weight = f"coalesce(weight * try_divide(goal_{axis}, margin), 0)"
                cells = select_columns(
                    with_marginals,
                    cells.columns,
                    {"weight": f"least({weight}, {_MAX_WEIGHT})"},
                )
        cells = store(cells)
        if cells.filter(
            f"abs(least(weight, 1) - before) > {literal(tolerance)}"
        ).isEmpty():
            break
    return cells


def _add_marginal_single_partition(
    cells: DataFrame, amount: str, axis: int
) -> DataFrame:
    marginal = f"sum({amount}) OVER (PARTITION BY cell[{axis}])"
    return with_columns(cells.coalesce(1), {"margin": marginal})


def _add_marginal_by_join(
    store: MaterializeFn, cells: DataFrame, amount: str, axis: int
) -> DataFrame:
    """Add marginals by aggregating and joining back, which scales to any number of cells per value."""
    keyed = with_columns(store(cells), {"value": f"array(cell[{axis}])"})
    marginals = store(aggregate(keyed, ["value"], {"margin": f"sum({amount})"}))
    return lookup_join_materialized(keyed, marginals, ["value"])


def _add_token_targets(
    cells: DataFrame,
    targets: Sequence[MixtureTarget],
    token_budget: float,
    add_marginal: _MarginalFn,
) -> DataFrame:
    """Keep cells with positive target weights and add per-axis token targets as ``goal_<axis>``."""
    weight_exprs = []
    for axis, target in enumerate(targets):
        if isinstance(target, Mapping):
            cases = "".join(
                f"WHEN cell[{axis}] <=> string({literal(value)}) THEN {literal(float(weight))} "
                for value, weight in target.items()
            )
            weight_exprs.append(f"CASE {cases}ELSE 0D END" if target else "0D")
            cells = cells.filter(f"{weight_exprs[axis]} > 0")
        else:
            weight_exprs.append(f"power(margin, {literal(float(target))})")
    eligible_cells = cells
    for axis, weight_expr in enumerate(weight_exprs):
        keyed = with_columns(eligible_cells, {"value": f"cell[{axis}]"})
        marginals = aggregate(
            keyed, ["value"], {"cell": "first(cell)", "margin": "sum(tokens)"}
        )
        (total_weight,) = marginals.selectExpr(f"sum({weight_expr})").first()
        target_column = {
            f"goal_{axis}": f"{weight_expr} * {literal(token_budget / (total_weight or 1))}"
        }
        cells = select_columns(
            add_marginal(cells, "tokens", axis), cells.columns, target_column
        )
    return cells
