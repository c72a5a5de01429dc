"""DuckDB SQL reference implementations of selected corpus jobs, over the same input tables."""

from riskloom.llm.licenses import LICENSE_PHRASES, LICENSE_TEMPLATES

_lower_ascii_sql = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_TEXT_SQL = "coalesce(text, '')"
_WORDS_SQL = rf"regexp_extract_all({_lower_ascii_sql(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_url_part_sql = "coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {}), '')".format


def _ngrams_sql(table: str, key: str, length: str) -> str:
    """Build a query for all ``length``-word n-grams of a table's ``words``, with 1-based ``start``."""
    return f"""
    SELECT {key}, {length} AS length, unnest(range(1, len(words) - {length} + 2)) AS start,
        unnest([array_to_string(words[i : i + {length} - 1], ' ')
            FOR i IN range(1, len(words) - {length} + 2)]) AS passage
    FROM {table}"""


def _tokenized_table_sql(labels_by_text: dict[str, str]) -> str:
    """Build a query that returns each text's ``label`` and tokenized ``words``."""
    values = ", ".join(
        f"('{text}', '{label}')" for text, label in labels_by_text.items()
    )
    return f"SELECT label, {_WORDS_SQL} AS words FROM (VALUES {values}) AS given(text, label)"


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id, {_lower_ascii_sql(_url_part_sql(1))} AS host, {_url_part_sql(2)} AS path FROM pages
), rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule,
    coalesce(r.verdict, IF(regexp_matches('.' || u.host,
        '[.](adult-x|ads-track|casino-win|cheap-pills|free-bets|spam-farm)'
        || '[.]example[.](com|net|org)$'), 'block', 'allow')) AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark WHERE len(words) > 0
), docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
hits AS (
    SELECT doc_id, item_id, unnest(range(d.start, d.start + d.length)) AS word
    FROM ({_ngrams_sql("docs, (SELECT DISTINCT size FROM items)", "doc_id", "size")}) d
    JOIN ({_ngrams_sql("items", "item_id", "size")}) i USING (passage)
), counted AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN counted USING (doc_id)
"""

REMOVED_PASSAGES_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), repeats AS (
    SELECT doc_id, start FROM ({_ngrams_sql("docs", "doc_id", "50")})
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

LICENSE_FINDINGS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
templates AS (SELECT *, max(len(words)) OVER () AS stride FROM ({_tokenized_table_sql(LICENSE_TEMPLATES)})),
places AS (
    SELECT doc_id, count(*) AS places, min(start) - 1 AS first_word, max(start) - 1 AS last_word,
        list(label) AS named
    FROM ({_ngrams_sql("docs, range(3, 5) AS sizes(size)", "doc_id", "size")})
    JOIN ({_tokenized_table_sql(LICENSE_PHRASES)}) ON passage = array_to_string(words, ' ') GROUP BY doc_id
), blocks AS (
    SELECT doc_id, unnest([words[i + 1 : i + 2 * stride]
        FOR i IN range(0, greatest(len(words) - stride, 1), stride)]) AS block
    FROM docs, (SELECT DISTINCT stride FROM templates)
), matches AS (
    SELECT doc_id, list(label) AS matched, max(containment) AS best
    FROM (
        SELECT *, len(list_intersect(block, words)) / len(list_distinct(words)) AS containment
        FROM blocks, templates
    ) WHERE containment >= 0.9 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
    coalesce(array_to_string(list_sort(list_distinct(named)), ','), '') AS base_labels,
    coalesce(array_to_string(list_sort(list_distinct(list_concat(named, matched))), ','), '')
        AS labels,
    IF(n_base > 0, 1, coalesce(best, 0)) AS score
FROM docs LEFT JOIN places USING (doc_id) LEFT JOIN matches USING (doc_id)
"""

REMOVED_LINES_SQL = r"""
WITH lines AS (
    SELECT *, list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), uses AS (SELECT doc_id, line_no, len(words) AS size, unnest(words) AS word FROM lines),
later AS (
    SELECT DISTINCT a.doc_id, a.line_no, true AS is_removed FROM uses a JOIN uses b USING (word)
    WHERE b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no
    GROUP BY a.doc_id, a.line_no, a.size, b.doc_id, b.line_no, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL),
        IF(count(line) > 0, '', NULL)) AS text,
    count(*) FILTER (len(words) > 0) AS n_lines, count(is_removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN later USING (doc_id, line_no)
GROUP BY doc_id
"""
