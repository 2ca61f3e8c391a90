"""DuckDB statements for the results of this package that plain SQL can state; tests compare both."""

# The ten best documents for each benchmark item.
RANKED_DOCUMENTS = r"""
WITH numbered AS (SELECT doc_id, text, row_number() OVER () AS place FROM documents),
words AS (
  SELECT place, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM numbered),
repeats AS (SELECT place, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT place, count(*) AS n FROM words GROUP BY ALL),
totals AS (SELECT count(*) AS holders, sum(n)::BIGINT AS length FROM lengths),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(holders) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM repeats, totals GROUP BY term),
wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scores AS (
  SELECT item_id, place, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * holders) // length))))::BIGINT AS score
  FROM wanted JOIN weights USING (term) JOIN repeats USING (term) JOIN lengths USING (place), totals
  GROUP BY item_id, place)
SELECT item_id, rank::INTEGER AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS FIRST) AS rank
  FROM scores JOIN numbered USING (place) WHERE score > 0)
WHERE rank <= 10
"""
