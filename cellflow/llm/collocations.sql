-- The 2000 strongest phrases per language: all word sequences counted one by one.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x{0A}-\x{0D}]')) AS piece
    FROM documents
),
words AS (SELECT lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM words GROUP BY lang),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS place FROM words),
phrases AS (
    SELECT lang, size, array_to_string(words[place:place + size - 1], ' ') AS phrase, count(*) AS a
    FROM starts, range(1, 6) AS sizes(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING count(*) >= 100
),
apart AS (
    SELECT * FROM phrases AS p
    WHERE size > 1 AND NOT EXISTS (
        SELECT 1 FROM phrases AS longer
        WHERE longer.lang = p.lang AND longer.size > p.size AND longer.a >= p.a AND contains(' ' || longer.phrase || ' ', ' ' || p.phrase || ' ')
    )
),
cuts AS (
    SELECT lang, phrase, a, unnest(range(1, size)) AS cut, string_split(phrase, ' ') AS words FROM apart
),
scores AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, cut, f.a AS l, r.a AS r, n, ((1000 * cuts.a::HUGEINT * n) // (f.a::HUGEINT * r.a))::BIGINT AS score
    FROM cuts
    JOIN phrases AS f ON f.lang = cuts.lang AND f.phrase = array_to_string(words[1:cut], ' ')
    JOIN phrases AS r ON r.lang = cuts.lang AND r.phrase = array_to_string(words[cut + 1:], ' ')
    JOIN totals ON totals.lang = cuts.lang
),
lowest AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER best AS rank, phrase, a, l, r, n, score
FROM lowest
WINDOW best AS (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)
QUALIFY row_number() OVER best <= 2000
