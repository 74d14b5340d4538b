"""Brute-force DuckDB SQL reference implementations of selected queries in ``llm.queries``."""

from __future__ import annotations

from pulsegrid.llm.text import WORD_PATTERN

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _split_words_sql(text_expr: str) -> str:
    return f"SELECT *, regexp_extract_all(coalesce({text_expr}, ''), '{WORD_PATTERN}') AS words FROM documents"


def _word_ngrams_sql(ngram_size: int) -> str:
    """Build SQL that selects each ``word`` in "split", its position (``place``) and the n-gram starting there.

    The n-gram (``phrase``) is null if too few words remain in the document.
    """
    return f"""
    SELECT doc_id, place, word, IF(count(*) OVER ahead = {ngram_size}, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)"""


def _is_covered_sql(ngram_size: int) -> str:
    return f"coalesce(bool_or(hit) OVER (PARTITION BY doc_id ORDER BY place ROWS {ngram_size - 1} PRECEDING), false)"


HOST_VERDICTS = f"""
WITH split AS ({_split_words_sql("text")}), hits AS (
  SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS hit FROM ({_word_ngrams_sql(5)})
), repeats AS (
  SELECT doc_id, count(*) FILTER (covered) AS n FROM (SELECT doc_id, {_is_covered_sql(5)} AS covered FROM hits) GROUP BY 1
), signals AS (
  SELECT doc_id, lower(source) AS host, len(words) AS n_words,
         coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
         len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
         [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines,
         len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
         n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
         base_failed OR n_symbols > 1e-1 * n_words OR n_dup_lines > 3e-1 * len(lines)
           OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words AS any_failed
  FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
  SELECT host, count(*) AS n, count(*) FILTER (any_failed) AS k FROM signals WHERE host IS NOT NULL GROUP BY 1
), priors AS (
  SELECT *, avg(k / n) OVER () AS mean, avg(1 / n) OVER () AS noise, var_samp(k / n) OVER () AS variance FROM hosts
), rates AS (
  SELECT host, (variance / (mean * (1 - mean)) - noise) / (1 - noise) AS correlation,
         IF(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength,
         (k + mean * strength) / (n + strength) AS host_rate
  FROM priors)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept, host, host_rate
FROM signals LEFT JOIN rates USING (host)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS ({_split_words_sql(_LOWERCASE_TEXT_SQL)}), shingles AS MATERIALIZED (
  SELECT doc_id, phrase FROM ({_word_ngrams_sql(5)}) WHERE phrase IS NOT NULL
  UNION SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) BETWEEN 1 AND 4
), sizes AS (
  SELECT doc_id, count(phrase) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS MATERIALIZED (
  SELECT a, b
  FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (phrase) GROUP BY ALL)
  JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)
), reachable(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_REPEATS = f"""
WITH split AS ({_split_words_sql("text")}), hits AS (
  SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS hit FROM ({_word_ngrams_sql(50)})
), judged AS (SELECT doc_id, place, word, {_is_covered_sql(50)} AS removed FROM hits)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY 1
"""

# Compute CRC-32 bit by bit, using the reflected polynomial 0xEDB88320.
_WORD_CRC32_SQL = """xor(4294967295, list_reduce(
  [4294967295] || flatten([[(('0x' || pair)::BIGINT >> place) & 1 FOR place IN range(8)]
                           FOR pair IN regexp_extract_all(hex(word), '..')]),
  lambda state, digit: xor(state >> 1, (xor(state, digit) & 1) * 3988292384)))"""

IMPORTANCE_SAMPLE = rf"""
WITH words AS MATERIALIZED (
  SELECT doc_id, is_raw, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
  FROM (SELECT doc_id, true AS is_raw, text FROM documents UNION ALL SELECT NULL, false, text FROM benchmark)
), features AS MATERIALIZED (
  FROM words JOIN (SELECT word, {_WORD_CRC32_SQL} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)) USING (word)
), totals AS (
  SELECT bucket, count(*) FILTER (is_raw)::DOUBLE AS s, count(*) FILTER (NOT is_raw)::DOUBLE AS t
  FROM features GROUP BY 1
), gains AS (
  SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
  FROM totals
), scored AS (
  SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
         weight + floor(-1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 5e-1) / 4294967296)))::BIGINT
           AS score
  FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id) GROUP BY 1
), drawn AS (
  SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scored WHERE n_features >= 20
  QUALIFY 100 * rank <= 10 * count(*) OVER ())
FROM scored LEFT JOIN drawn USING (doc_id)
"""
