"""DuckDB SQL reference implementations of selected text queries, used for expected results in tests."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH doc AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
item AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_window AS (
    SELECT item_id, size, unnest([words[p : p + size - 1] FOR p IN range(1, len(words) - size + 2)]) AS phrase
    FROM item WHERE size > 0
), doc_word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM doc
), stretch AS (
    SELECT doc_id, place, list(word) OVER ten_words AS ahead
    FROM doc_word
    WINDOW ten_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
), hit AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word_no
    FROM (SELECT doc_id, place, ahead[:size] AS phrase FROM stretch, (SELECT DISTINCT size FROM item_window))
    JOIN item_window USING (phrase)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word_no) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM doc) LEFT JOIN hit USING (doc_id)
GROUP BY doc_id
"""

# Requires a ``folds`` table with a ``held_out`` flag for each ``doc_id``.
WORD_COUNT_SCORES_SQL = rf"""
WITH token AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') || ['']) AS word
    FROM documents JOIN folds USING (doc_id)
), seen AS (SELECT word, count(*) AS times FROM token WHERE NOT held_out GROUP BY word),
totals AS (SELECT coalesce(sum(times), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM seen)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
       sum(log10((coalesce(times, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM token LEFT JOIN seen USING (word), totals
GROUP BY ALL
"""

PHRASE_COLLOCATIONS_SQL = rf"""
WITH piece AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+')
               AS words
    FROM documents
), occurrence AS (
    SELECT lang, unnest([words[p : p + size - 1] FOR p IN range(1, len(words) - size + 2)]) AS words
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS size FROM piece)
), counted AS (SELECT lang, words, count(*) AS f FROM occurrence GROUP BY ALL),
total AS (SELECT lang, sum(f)::BIGINT AS n FROM counted WHERE len(words) = 1 GROUP BY lang),
candidate AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counted WHERE len(words) > 1 AND f >= 100
), cut AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidate
    WHERE NOT EXISTS (
        SELECT 1 FROM candidate AS longer
        WHERE longer.lang = candidate.lang AND longer.a >= candidate.a AND longer.phrase <> candidate.phrase
          AND contains(' ' || longer.phrase || ' ', ' ' || candidate.phrase || ' ')
    )
), scored AS (
    SELECT cut.lang, phrase, a, one.f AS l, other.f AS r, n,
           (1000 * a::HUGEINT * n // (one.f::HUGEINT * other.f))::BIGINT AS score
    FROM cut JOIN total USING (lang)
    JOIN counted AS one ON one.lang = cut.lang AND one.words = cut.words[:k]
    JOIN counted AS other ON other.lang = cut.lang AND other.words = cut.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
