"""DuckDB SQL equivalents of the text jobs."""

from millwright.plans.inputs import REVIEW_STOP_WORDS
from millwright.plans.inputs_sql import CLAIMS, WORDS, file_lines_sql
from millwright.plans.texts import COMPLAINT_STOP_WORDS, LEXICON

_TERM_COUNTS = rf"""(
    SELECT clm_sk, term, count(*)::INT AS term_count
    FROM (SELECT clm_sk, unnest(regexp_extract_all(lower(contdesc), '[\pL\pN_][\pL\pN_]+')) AS term FROM {CLAIMS})
    GROUP BY ALL
)"""

WORD_COUNT = r"""
SELECT regexp_extract(piece, '^[a-z'']+') AS word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[ \r\n]')) AS piece FROM documents)
WHERE word <> '' GROUP BY ALL
"""

COMPLAINT_TEXT_CLEAN = rf"""
WITH spaced AS (
    SELECT clm_sk, regexp_replace(replace(lower(contdesc), '''', ''), '[^[:^punct:]/]', ' ', 'g') AS text FROM {CLAIMS}
),
kept AS (SELECT clm_sk, [w FOR w IN regexp_extract_all(text, '[^[:space:]]+') IF w NOT IN {tuple(COMPLAINT_STOP_WORDS)}]
    AS words FROM spaced)
SELECT clm_sk, if(len(words) = 0, '', array_to_string(words, ' ')) AS cleaned, coalesce(len(words), 0)::INT AS word_qty
FROM kept
"""

REVIEW_TOP_BIGRAMS = f"""
WITH kept AS (SELECT review_id, score, [w FOR w IN {WORDS} IF w NOT IN {tuple(REVIEW_STOP_WORDS)}] AS words
    FROM reviews),
pairs AS (SELECT review_id, score, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS bigram
    FROM kept),
counts AS (
    SELECT segment, bigram, count(DISTINCT review_id) AS review_qty
    FROM pairs, (VALUES ('all'), ('negative')) segments(segment) WHERE segment = 'all' OR score < 3 GROUP BY ALL
)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY review_qty DESC, bigram))::INT AS position, bigram,
       review_qty
FROM counts QUALIFY position <= 10
"""

COMPLAINT_TFIDF = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM {_TERM_COUNTS}),
weighted AS (SELECT *, term_count * (ln((SELECT 1 + count(DISTINCT clm_sk) FROM claims) / (1 + df)) + 1) AS w
    FROM counted)
SELECT clm_sk, term, term_count, df, w / sqrt(sum(w * w) OVER (PARTITION BY clm_sk)) AS weight FROM weighted
"""

TERM_COOCCURRENCE = f"""
WITH counted AS (SELECT *, sum(term_count * term_count) OVER (PARTITION BY term) AS own FROM {_TERM_COUNTS})
SELECT a.term AS term_a, b.term AS term_b, sum(a.term_count * b.term_count)::BIGINT AS weight,
       weight / max(a.own) AS share_a, weight / max(b.own) AS share_b
FROM counted a JOIN counted b ON a.clm_sk = b.clm_sk AND a.term < b.term GROUP BY 1, 2
"""

ANAGRAM_GROUPS = r"""
SELECT array_to_string(list_sort(regexp_extract_all(word, '.')), '') AS letters, count(*)::INT AS word_qty,
       list(word ORDER BY word) AS words
FROM (SELECT DISTINCT unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM documents) GROUP BY ALL
HAVING count(*) > 1
"""

LEXICON_SENTIMENT = f"""
WITH scored AS (SELECT review_id, [MAP {LEXICON}[w] FOR w IN {WORDS}] AS scores FROM reviews)
SELECT review_id, coalesce(list_sum(scores), 0)::INT AS sentiment_score,
       ['negative', 'neutral', 'positive'][sign(sentiment_score) + 2] AS category,
       [i::INT FOR i IN range(len(scores)) IF scores[i + 1] IS NOT NULL] AS offsets
FROM scored
"""

ENTITY_COUNTS = f"""
WITH lines AS (
    SELECT *, string_split(line, chr(9)) AS f, len(f) = 2 AND f[1] <> '' AND f[2] NOT IN ('', 'O') AS tagged
    FROM {file_lines_sql("tagged_news")}
),
runs AS (SELECT *, line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS run FROM lines WHERE tagged),
entities AS (
    SELECT string_agg(f[1], ' ' ORDER BY line_no) AS entity_name, arg_max(f[2], line_no) AS entity_type
    FROM runs GROUP BY file_id, run
)
SELECT entity_name, entity_type, count(*) AS mentions, rank() OVER (ORDER BY count(*) DESC) AS mention_rank
FROM entities GROUP BY 1, 2
"""

REVIEW_TERM_DISPERSION = f"""
SELECT review_id, (i - 1)::INT AS "offset", term
FROM (SELECT review_id, unnest(w) AS term, generate_subscripts(w, 1) AS i FROM (SELECT *, {WORDS} AS w FROM reviews))
WHERE term IN ('great', 'stale', 'recommend')
"""

FEED_MENTIONS = r"""
SELECT mention, count(*) AS qty, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT unnest(list_filter(parts, lambda part, i: regexp_matches(part, '^[@#].')
                                     AND NOT regexp_matches(coalesce(parts[i - 1], ''), '[\pL\pN_&]$'))) AS mention
    FROM (
        SELECT regexp_extract_all(lower(try_cast(line AS JSON) ->> 'text'), '(?s)[@#]?[\pL\pN_]+|.') AS parts
        FROM feed_lines
    )
)
GROUP BY mention
"""
