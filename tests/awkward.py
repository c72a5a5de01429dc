"""Synthetic test tables with many nulls, ties, duplicates, hot keys and malformed strings."""

import csv
import io
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.enterprise import (
    AMOUNT_COLUMNS,
    TIME_COLUMNS,
    CODE_COLUMNS,
    RECORD_COLUMNS,
)
from riskloom.sources.deliveries import build_source_header
from riskloom.sources.inputs import INPUT_TYPES

TEXTS = (
    *(
        None,
        "",
        " ",
        "nan",
        "NA",
        "-1",
        "012",
        "12.0",
        " 12",
        "12 ",
        "１２",
        "未知",
        "𠮟7",
        "a",
        "A",
    ),
    *("it's", 'say "so"', '"', "back\\slash\\", "${x}", "a,b", "#1", "`", "%2B+", "\0"),
    "\N{LINE SEPARATOR}",
)
SCOPES = (
    None,
    "",
    "[1]",
    "[1, 2]",
    "a，b",
    ",",
    'x\n"y",z',
    "x\r\ny",
    "x\ry",
    "\n",
    "1," * 11,
)
CLOCK_TEXTS = (
    *(
        None,
        "",
        "00:00.0",
        "99:99",
        "1:05",
        "123:45",
        "1:05.0",
        "1:2:3",
        " 6:20",
        "-2:15",
        "+3:07",
    ),
    *(
        "9: 8",
        "1 :-2",
        "17:",
        ":5",
        "21：09.0",
        "2019-11-26",
        "１２:34",
        "1:2\n",
        "1_0:2",
    ),
)
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_NUMBERS = (
    *(
        "5.",
        ".5",
        "+1e3",
        "-0",
        "1E-400",
        "1e999",
        "5.00E+09",
        '"1,480.00"',
        '"7"',
        "50万",
        " 1",
    ),
    *(
        "1 ",
        "1d",
        "0x1p3",
        "Infinity",
        "inf",
        ".",
        "e5",
        "１",
        "N/A",
        '"NULL"',
        '""',
        "none",
    ),
)
EDGE_CASE_IDS = (
    *(
        "+7",
        "-7",
        "007",
        '"8"',
        "9223372036854775807",
        "9223372036854775808",
        "7.0",
        " 7",
        "",
    ),
    *("NA", "５", "1e3", "-9223372036854775808"),
)
LONG_FIELD = '"' + 'x,""' * 5000 + '"'
EDGE_CASE_FIELDS = (
    'a"b',
    '"a"b',
    '"a',
    ' "a"',
    '"a" ',
    '"a""',
    '""""',
    '"a\\"',
    LONG_FIELD,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _make_amount(rng: random.Random) -> float | None:
    roll = rng.random()
    if roll < 0.07:
        return rng.choice(MISSING_VALUES)
    if roll < 0.2:
        return rng.choice((0.0, -0.0, -1.0))
    return rng.lognormvariate(2, 1.5) * rng.choice((1, 1, 1, -1))


def _make_record(rng: random.Random) -> dict:
    record = {name: rng.choice(TEXTS) for name in CODE_COLUMNS}
    record["postcode"] = str(rng.randrange(200))
    record["scope"] = rng.choice(SCOPES)
    record |= {name: rng.choice(CLOCK_TEXTS) for name in TIME_COLUMNS}
    record["founded"] = f"{rng.randrange(60):02d}:{rng.randrange(60):02d}.0"
    record |= {name: _make_amount(rng) for name in AMOUNT_COLUMNS}
    record["debt_end"] = record["debt_begin"] and 2 * record["debt_begin"] + 1
    return record | {"cancelled": None, "reserve_begin": 0.1, "reserve_end": None}


def _make_enterprises(rng: random.Random, ids: range) -> list[dict]:
    """Generate enterprise rows: a third share one complete record, and some are almost all null."""
    common_record = _make_record(random.Random(1)) | dict.fromkeys(
        AMOUNT_COLUMNS[:7], 3.25
    )
    rows = []
    for enterprise_id in ids:
        roll = rng.random()
        if roll < 0.33:
            record = common_record | {"cash_end": rng.choice((0.0, -0.0))}
        elif roll < 0.38:
            record = dict.fromkeys(RECORD_COLUMNS) | {
                "capital": rng.choice(MISSING_VALUES)
            }
        elif roll < 0.42 and rows:
            record = rows[-1]
        else:
            record = _make_record(rng)
        rows.append(record | {"id": enterprise_id})
    return rows


def _make_labels(rng: random.Random, train: list[dict]) -> list[dict]:
    labels = [
        {"id": 420, "label": 1},
        *({"id": key, "label": key % 2} for key in range(900, 912)),
    ]
    for row in train:
        positive_rate = (
            0.6 if (row["status"] or "") > "A" or (row["vat"] or 0) > 20 else 0.2
        )
        label = (
            rng.choice((None, -1, 2))
            if rng.random() < 0.05
            else int(rng.random() < positive_rate)
        )
        if rng.random() < 0.95:
            labels.append({"id": row["id"], "label": label})
    return labels


def _make_score(rng: random.Random) -> float | None:
    edge_case = rng.choice((*MISSING_VALUES, 0.0, -0.0, 1.5))
    return (
        edge_case if rng.random() < 0.1 else round(rng.random(), rng.choice((1, 2, 9)))
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_score_file(rng: random.Random) -> list[dict]:
    ids = [*rng.choices(range(395, 620), k=260), *[396] * 12]
    return [{"id": key, "label": _make_score(rng)} for key in ids]


def _make_member_scores(rng: random.Random) -> list[dict]:
    rows = [
        {
            "id": key,
            "model": model,
            "score": {3: 0.1, 4: math.nan}.get(model, _make_score(rng)),
        }
        for key in range(400, 500)
        for model in (-1, 2, 3, 4, 10)
        if rng.random() < 0.9
    ]
    single_model_rows = [
        {"id": 700, "model": 11, "score": 0.4},
        {"id": 701, "model": 2, "score": None},
    ]
    return _add_duplicates(rng, rows + single_model_rows)


def _make_fold_scores(rng: random.Random) -> list[dict]:
    rows = [
        {
            "id": key,
            "cell": cell,
            "fold": key % 5,
            "score": None if cell == 3 else _make_score(rng),
        }
        for key in range(-60, 400)
        for cell in (1, 3, 20, 40)
        if cell == 20 or rng.random() < 0.4
    ]
    tied_rows = [
        row | {"cell": row["cell"] + 1} for row in rows if row["cell"] in (1, 20)
    ]
    return _add_duplicates(
        rng, [*rows, *tied_rows, {"id": 901, "cell": 7, "fold": 0, "score": 0.5}]
    )


def _make_filings(rng: random.Random, test: list[dict]) -> list[dict]:
    rows = []
    for filing_id in range(150):
        record = rng.choice((_make_record(rng), rng.choice(test)))
        if filing_id % 7 == 0:
            record = record | {"registry": "never seen", "scope": "," * 40}
        timestamps = {
            "filed_at": rng.choice(
                (None, datetime(2023, rng.randint(1, 3), rng.randint(1, 2)))
            ),
            "received_at": datetime(
                rng.choice((2022, 2023)), rng.choice((1, 2, 12)), 28
            ),
        }
        enterprise_id = 450 if filing_id % 3 == 0 else rng.randrange(570, 615)
        rows.append(record | timestamps | {"filing_id": filing_id, "id": enterprise_id})
    return _add_duplicates(rng, rows)


def _make_csv_lines(rng: random.Random) -> list[dict]:
    def make_fields() -> list[str]:
        values = _make_record(rng) | {"scope": rng.choice(SCOPES[:6])}
        values |= {
            name: value.strip("\n") for name in TIME_COLUMNS if (value := values[name])
        }
        values |= {
            name: None
            for name in AMOUNT_COLUMNS
            if values[name] in (math.inf, -math.inf)
        }
        fields = []
        for value in (rng.randrange(40), *(values[name] for name in RECORD_COLUMNS)):
            csv.writer(buffer := io.StringIO(), lineterminator="").writerow([value, ""])
            fields.append(buffer.getvalue()[:-1])
        return fields

    def make_line_with_field(index: int, text: str) -> str:
        return ",".join(
            text if i == index else field for i, field in enumerate(make_fields())
        )

    lines = [",".join(make_fields()) for _ in range(60)]
    lines += [
        make_line_with_field(rng.randrange(15, 34), text) for text in EDGE_CASE_NUMBERS
    ]
    lines += [make_line_with_field(0, text) for text in EDGE_CASE_IDS]
    lines += [
        make_line_with_field(index, text)
        for text in EDGE_CASE_FIELDS
        for index in (9, 33)
    ]
    lines += [
        None,
        "",
        " ",
        ",".join(make_fields()[:-1]),
        ",".join(make_fields()) + ",",
        build_source_header(),
    ]
    lines += ["1" + ",x" * 33, "x" + ",x" * 33, lines[0], lines[0]]
    rng.shuffle(lines)
    lines_by_file = {
        "plain.csv": [build_source_header(), *lines[:70]],
        "_交付 1+1%20=a/b.csv": [
            "\N{BYTE ORDER MARK}" + build_source_header(),
            *lines[70:100],
        ],
        "": [None, *lines[100:]],
        "only header.csv": [build_source_header()],
        "only blanks.csv": [lines[1], "", None],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, file_lines in lines_by_file.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    rows.append(
        {"file_name": "no header.csv", "line_no": 5, "line": ",".join(make_fields())}
    )
    return [
        row | {"line_id": line_id}
        for line_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _make_tree_nodes(rng: random.Random) -> list[dict]:
    rows = []

    def add_subtree(
        tree_key: dict, node: int, depth: int, unused_ids: list[int]
    ) -> None:
        is_leaf = depth == 0 or rng.random() < 0.2
        children = [-1, -1] if is_leaf else [unused_ids.pop(), unused_ids.pop()]
        rows.append(
            {
                **tree_key,
                "node": node,
                "is_leaf": is_leaf,
                "feature": "" if is_leaf else rng.choice(AMOUNT_COLUMNS),
                "threshold": rng.choice((0.0, 3.25, -1.0, 10.0)),
                "missing_left": rng.random() < 0.5,
                "left_node": children[0],
                "right_node": children[1],
                "leaf_value": rng.randint(-64, 64) / 128,
            }
        )
        for child in () if is_leaf else children:
            add_subtree(tree_key, child, depth - 1, unused_ids)

    for model, (num_trees, depth) in {7: (23, 3), -2: (4, 7), 3: (2, 0)}.items():
        for tree in range(1, num_trees + 1):
            add_subtree(
                {"model": model, "tree": tree}, 0, depth, rng.sample(range(1, 999), 300)
            )
    return rng.sample(rows, len(rows))


def write_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    train = _make_enterprises(rng, range(-50, 400))
    test = _make_enterprises(rng, range(400, 600))
    tables = {
        "enterprise_train": train,
        "enterprise_test": test,
        "train_labels": _make_labels(rng, train),
        "enterprise_filings": _make_filings(rng, test),
        "csv_lines": _make_csv_lines(rng),
        **{f"scores_{model}": _make_score_file(rng) for model in "abc"},
        "member_scores": _make_member_scores(rng),
        "fold_scores": _make_fold_scores(rng),
        "tree_nodes": _make_tree_nodes(rng),
    }
    for name, rows in tables.items():
        schema = pa.schema(
            (field, _ARROW_TYPES[dtype]) for field, dtype in INPUT_TYPES[name].items()
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
