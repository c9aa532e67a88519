"""DuckDB implementations of the corpus queries that can be expressed in plain SQL."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 50 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT doc_id, word, place,
        is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (
        FROM judged QUALIFY NOT bool_or(is_repeat) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
        )
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
suffixes AS (
    SELECT lang, unnest([words[place:place + 2] FOR place IN range(1, len(words) + 1)]) AS words
    FROM split
),
prefixes AS (
    SELECT lang, unnest([words[:size] FOR size IN range(1, len(words) + 1)]) AS words FROM suffixes
),
frequent AS (SELECT lang, words, count(*) AS f FROM prefixes GROUP BY ALL HAVING f >= 10),
enclosed AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM frequent WHERE len(words) = 3
),
cuts AS (
    SELECT p.lang, p.words, p.f AS a, unnest(range(1, len(p.words))) AS cut
    FROM frequent p
    ANTI JOIN enclosed e ON e.lang = p.lang AND e.words = p.words AND 100 * e.f >= 50 * p.f
),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000 * a::HUGEINT * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
),
sizes AS (SELECT lang, count(*) AS n FROM suffixes GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
QUALIFY rank <= 2000
"""
