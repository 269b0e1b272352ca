"""Reference SQL for the jobs in :mod:`matchwright.plans.jobs`, in DuckDB's dialect.

Each constant states what one job returns, written directly from the job's
definition over the input tables (registered as views under their names).
The tests run them in DuckDB and compare with the Spark jobs. Shared pieces
are common table expressions composed below.
"""

from __future__ import annotations

# Clean catalogs: exact copies count once; an id with differing rows is dropped.
_CLEAN = """
left_d AS (SELECT DISTINCT id, name, description, price FROM left_products),
left_clean AS (SELECT * FROM left_d WHERE id IN (SELECT id FROM left_d GROUP BY id HAVING count(*) = 1)),
right_d AS (SELECT DISTINCT id, name, description, manufacturer, price FROM right_products),
right_clean AS (SELECT * FROM right_d WHERE id IN (SELECT id FROM right_d GROUP BY id HAVING count(*) = 1))
"""

# Price text to double under the accepted number grammar.
_PARSE = (
    "CASE WHEN regexp_full_match(trim(regexp_replace({p}, '[$,]', '', 'g'), ' '), "
    "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(regexp_replace({p}, '[$,]', '', 'g'), ' ') AS DOUBLE) END"
)

# Current vectors of model 7 per side.
_CURRENT = """
vec AS (SELECT 'L' AS side, * FROM left_vectors UNION ALL SELECT 'R' AS side, * FROM right_vectors),
m AS (SELECT * FROM vec WHERE model_id = 7),
dims AS (
  SELECT side, len AS dim FROM (
    SELECT side, len(embedding) AS len, count(*) AS n FROM m WHERE embedding IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY side ORDER BY n DESC, len ASC) = 1),
latest AS (SELECT side, product_id, max(embedded_at) AS t FROM m GROUP BY ALL),
at_latest AS (
  SELECT m.side, m.product_id, m.embedded_at,
         count(DISTINCT m.embedding) + max(CASE WHEN m.embedding IS NULL THEN 1 ELSE 0 END) AS n_distinct,
         any_value(m.embedding) AS embedding
  FROM m JOIN latest l ON m.side = l.side AND m.product_id = l.product_id AND m.embedded_at = l.t
  GROUP BY ALL),
cur AS (
  SELECT a.side, a.product_id, 7::BIGINT AS model_id, a.embedding, a.embedded_at
  FROM at_latest a JOIN dims d ON a.side = d.side
  WHERE a.n_distinct = 1 AND a.embedding IS NOT NULL
    AND list_bool_and(list_transform(a.embedding, lambda x: isfinite(x)))
    AND NOT list_bool_and(list_transform(a.embedding, lambda x: x = 0))
    AND len(a.embedding) = d.dim)
"""

_PAIRS = """
lv AS (SELECT product_id, embedding::DOUBLE[] AS e FROM cur WHERE side = 'L'),
rv AS (SELECT product_id, embedding::DOUBLE[] AS e FROM cur WHERE side = 'R'),
pairs AS (
  SELECT l.product_id AS left_id, r.product_id AS right_id,
         list_inner_product(l.e, r.e) / (sqrt(list_inner_product(l.e, l.e)) * sqrt(list_inner_product(r.e, r.e)))
           AS similarity
  FROM lv l, rv r),
thr AS (SELECT max(similarity_threshold) AS t FROM match_settings),
best AS (
  SELECT left_id, right_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY left_id ORDER BY similarity DESC, right_id ASC) AS rn FROM pairs)
  WHERE rn = 1 AND similarity >= (SELECT t FROM thr))
"""

_TRUTH = "truth AS (SELECT DISTINCT left_id, right_id FROM product_mapping)"

_RATIO = "CASE WHEN ({d}) > 0 THEN ((20000 * ({n}) + ({d})) // (2 * ({d})))::DOUBLE / 10000 END"

LOAD_LEFT_CATALOG_SQL = f"WITH {_CLEAN} SELECT id, name, description, price FROM left_clean"

LOAD_RIGHT_CATALOG_SQL = f"WITH {_CLEAN} SELECT id, name, description, manufacturer, price FROM right_clean"

CONFLICTING_CATALOG_IDS_SQL = """
SELECT 'L' AS side, id, count(*) AS rows, count(DISTINCT (id, name, description, price)) AS distinct_rows
FROM left_products GROUP BY id HAVING count(DISTINCT (id, name, description, price)) > 1
UNION ALL
SELECT 'R', id, count(*), count(DISTINCT (id, name, description, manufacturer, price))
FROM right_products GROUP BY id HAVING count(DISTINCT (id, name, description, manufacturer, price)) > 1
"""

DISTINCT_TRUTH_PAIRS_SQL = "SELECT DISTINCT left_id, right_id FROM product_mapping"

CANONICAL_TEXT_LEFT_SQL = f"""
WITH {_CLEAN}
SELECT id AS product_id, trim(lower(coalesce(name, '') || ' ' || coalesce(description, '')), ' ') AS clean_text, price
FROM left_clean
"""

CANONICAL_TEXT_RIGHT_SQL = f"""
WITH {_CLEAN}
SELECT id AS product_id,
       trim(lower(coalesce(name, '') || ' ' || coalesce(description, '') || ' ' || coalesce(manufacturer, '')), ' ')
         AS clean_text, price
FROM right_clean
"""

CANONICAL_TEXT_RAW_SQL = f"""
WITH {_CLEAN}
SELECT 'L' AS side, id AS product_id, concat_ws(' ', name, description) AS clean_text, price FROM left_clean
UNION ALL
SELECT 'R', id, concat_ws(' ', name, manufacturer, description), price FROM right_clean
"""

PARSE_PRICES_SQL = f"""
WITH {_CLEAN}
SELECT 'L' AS side, id, price, {_PARSE.format(p='price')} AS price_value FROM left_clean
UNION ALL
SELECT 'R', id, price, {_PARSE.format(p='price')} FROM right_clean
"""

CURRENT_VECTORS_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

BEST_MATCHES_SQL = f"WITH {_CURRENT}, {_PAIRS} SELECT * FROM best"

PAIR_SCORES_SQL = f"WITH {_CURRENT}, {_PAIRS} SELECT * FROM pairs"

TOP_K_MATCHES_SQL = f"""
WITH {_CURRENT}, {_PAIRS},
k AS (SELECT greatest(coalesce(max(default_top_k), 1), 1) AS k FROM match_settings)
SELECT left_id, right_id, similarity, rn AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY left_id ORDER BY similarity DESC, right_id ASC) AS rn FROM pairs)
WHERE rn <= (SELECT k FROM k)
"""

GRADED_MATCHES_SQL = f"""
WITH {_CURRENT}, {_PAIRS}
SELECT left_id, right_id, similarity, 'EMBEDDING_BASED' AS match_strategy,
  CASE WHEN similarity >= t + 0.6 * (1.0 - t) THEN 'HIGH'
       WHEN similarity >= t + 0.4 * (1.0 - t) THEN 'MEDIUM' ELSE 'LOW' END AS confidence_bucket,
  similarity AS final_confidence
FROM best, thr
"""

_COUNTS = f"""
{_TRUTH},
pred AS (SELECT DISTINCT left_id, right_id FROM best),
counts AS (
  SELECT (SELECT count(*) FROM truth) AS total_ground_truth_pairs,
         (SELECT count(*) FROM pred) AS total_predicted_pairs,
         (SELECT count(*) FROM pred JOIN truth USING (left_id, right_id)) AS true_positives,
         (SELECT count(DISTINCT left_id) FROM truth) AS truth_left,
         (SELECT count(DISTINCT left_id) FROM truth WHERE left_id IN (SELECT left_id FROM pred)) AS covered)
"""

_METRICS_SELECT = f"""
SELECT (SELECT t FROM thr) AS similarity_threshold,
  total_ground_truth_pairs, total_predicted_pairs, true_positives,
  total_predicted_pairs - true_positives AS false_positives,
  total_ground_truth_pairs - true_positives AS false_negatives,
  {_RATIO.format(n='true_positives', d='total_predicted_pairs')} AS precision,
  {_RATIO.format(n='true_positives', d='total_ground_truth_pairs')} AS recall,
  CASE WHEN total_predicted_pairs > 0 AND total_ground_truth_pairs > 0 THEN
    {_RATIO.format(n='2 * true_positives', d='total_predicted_pairs + total_ground_truth_pairs')} END AS f1,
  {_RATIO.format(n='covered', d='truth_left')} AS left_coverage
FROM counts
"""

MATCHING_METRICS_SQL = f"WITH {_CURRENT}, {_PAIRS}, {_COUNTS} {_METRICS_SELECT}"

CONFUSION_COUNTS_SQL = f"""
WITH {_CURRENT}, {_PAIRS}, {_COUNTS}
SELECT total_ground_truth_pairs, total_predicted_pairs, true_positives,
  total_predicted_pairs - true_positives AS false_positives,
  total_ground_truth_pairs - true_positives AS false_negatives
FROM counts
"""

PRICE_COMPARISON_SQL = f"""
WITH {_CLEAN}, {_CURRENT}, {_PAIRS}
SELECT b.left_id, b.right_id, l.price AS left_price, r.price AS right_price,
  CASE WHEN l.price IS NULL OR r.price IS NULL THEN 'INSUFFICIENT DATA'
       WHEN {_PARSE.format(p='l.price')} > {_PARSE.format(p='r.price')} THEN 'LEFT_OVERPRICED'
       WHEN {_PARSE.format(p='l.price')} < {_PARSE.format(p='r.price')} THEN 'RIGHT_OVERPRICED' END AS pricing_status
FROM best b LEFT JOIN left_clean l ON b.left_id = l.id LEFT JOIN right_clean r ON b.right_id = r.id
"""

APPLY_LEFT_UPDATES_SQL = f"""
WITH {_CLEAN},
ch AS (SELECT DISTINCT ON (change_id) *, lower(trim(op, ' ')) AS op_norm FROM left_updates),
valid AS (SELECT * FROM ch WHERE op_norm IN ('upsert', 'delete')),
win AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id, name, description, price FROM left_clean WHERE id NOT IN (SELECT id FROM win)
UNION ALL
SELECT id, name, description, price FROM win WHERE op_norm = 'upsert'
"""

CHANGE_FEED_LATENCY_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM left_updates)
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS change_date, count(*) AS changes,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_changes,
  max((epoch_us(received_at) - epoch_us(changed_at)) // 1000000) AS max_delay_seconds
FROM ch GROUP BY 1
"""

# Default hashing encoder over the batch text of both clean catalogs.
_LEFT_BATCH_TEXT = "trim(lower(coalesce(name, '') || ' ' || coalesce(description, '')), ' ')"
_RIGHT_BATCH_TEXT = (
    "trim(lower(coalesce(name, '') || ' ' || coalesce(description, '') || ' ' || coalesce(manufacturer, '')), ' ')"
)
_LEFT_RAW_TEXT = "concat_ws(' ', name, description)"
_RIGHT_RAW_TEXT = "concat_ws(' ', name, manufacturer, description)"


def _hashed(left_text: str, right_text: str) -> str:
    """Default hashing encoder over the given text expressions of both clean catalogs."""
    return f"""
texts AS (
  SELECT 'L' AS side, id AS product_id, {left_text} AS clean_text FROM left_clean
  UNION ALL
  SELECT 'R', id, {right_text} FROM right_clean),
toks AS (SELECT side, product_id, unnest(regexp_extract_all(lower(clean_text), '[a-z0-9]+')) AS t FROM texts),
hashed AS (SELECT side, product_id, ('0x' || substr(md5(t), 1, 8))::BIGINT AS h FROM toks),
per_pos AS (
  SELECT side, product_id, h % 128 AS pos, sum(CASE WHEN (h // 128) % 2 = 0 THEN 1 ELSE -1 END) AS v
  FROM hashed GROUP BY ALL),
grid AS (SELECT side, product_id, r.i FROM texts, range(128) r(i)),
dense AS (
  SELECT g.side, g.product_id, list(coalesce(p.v, 0)::FLOAT ORDER BY g.i) AS embedding
  FROM grid g LEFT JOIN per_pos p ON g.side = p.side AND g.product_id = p.product_id AND g.i = p.pos
  GROUP BY ALL),
emb AS (SELECT t.side, t.product_id, t.clean_text, d.embedding FROM texts t JOIN dense d USING (side, product_id))
"""


_HASHED = _hashed(_LEFT_BATCH_TEXT, _RIGHT_BATCH_TEXT)
_RAW_HASHED = _hashed(_LEFT_RAW_TEXT, _RIGHT_RAW_TEXT)

_TEXT_PAIRS = """
tl AS (SELECT product_id, embedding::DOUBLE[] AS e FROM emb
       WHERE side = 'L' AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))),
tr AS (SELECT product_id, embedding::DOUBLE[] AS e FROM emb
       WHERE side = 'R' AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))),
tpairs AS (
  SELECT l.product_id AS left_id, r.product_id AS right_id,
         list_inner_product(l.e, r.e) / (sqrt(list_inner_product(l.e, l.e)) * sqrt(list_inner_product(r.e, r.e)))
           AS similarity
  FROM tl l, tr r),
tthr AS (SELECT max(similarity_threshold) AS t FROM match_settings),
tbest AS (
  SELECT left_id, right_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY left_id ORDER BY similarity DESC, right_id ASC) AS rn FROM tpairs)
  WHERE rn = 1 AND similarity >= (SELECT t FROM tthr))
"""

HASHED_EMBEDDINGS_SQL = f"WITH {_CLEAN}, {_HASHED} SELECT * FROM emb"

TEXT_BEST_MATCHES_SQL = f"WITH {_CLEAN}, {_HASHED}, {_TEXT_PAIRS} SELECT * FROM tbest"

TIED_BEST_MATCHES_SQL = f"""
WITH {_CLEAN}, {_HASHED}, {_TEXT_PAIRS},
mx AS (SELECT left_id, max(similarity) AS best_similarity FROM tpairs GROUP BY left_id)
SELECT p.left_id, m.best_similarity, count(*) AS tied_right, min(p.right_id) AS chosen_right_id
FROM tpairs p JOIN mx m ON p.left_id = m.left_id AND p.similarity = m.best_similarity
GROUP BY p.left_id, m.best_similarity HAVING count(*) >= 2
"""

_ALL_VECTORS = """
allvec AS (SELECT 'L' AS side, * FROM left_vectors UNION ALL SELECT 'R' AS side, * FROM right_vectors),
alldims AS (
  SELECT side, model_id, len AS dim FROM (
    SELECT side, model_id, len(embedding) AS len, count(*) AS n FROM allvec WHERE embedding IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY side, model_id ORDER BY n DESC, len ASC) = 1)
"""

VECTOR_QUALITY_REPORT_SQL = f"""
WITH {_ALL_VECTORS},
st AS (
  SELECT v.side, v.model_id,
    CASE WHEN v.embedding IS NULL THEN 'null'
         WHEN list_bool_or(list_transform(v.embedding, lambda x: NOT isfinite(x))) THEN 'non_finite'
         WHEN list_bool_and(list_transform(v.embedding, lambda x: x = 0)) THEN 'zero'
         WHEN len(v.embedding) <> d.dim THEN 'wrong_length' ELSE 'ok' END AS status
  FROM allvec v LEFT JOIN alldims d ON v.side = d.side AND v.model_id = d.model_id),
grid AS (SELECT DISTINCT side, model_id, s.status FROM allvec,
         (VALUES ('null'), ('non_finite'), ('zero'), ('wrong_length'), ('ok')) s(status))
SELECT g.side, g.model_id, g.status, count(st.status) AS vectors
FROM grid g LEFT JOIN st ON g.side = st.side AND g.model_id = st.model_id AND g.status = st.status
GROUP BY ALL
"""

PRICE_QUALITY_REPORT_SQL = f"""
WITH {_CLEAN},
p AS (
  SELECT 'L' AS side, price, {_PARSE.format(p='price')} AS v FROM left_clean
  UNION ALL SELECT 'R', price, {_PARSE.format(p='price')} FROM right_clean),
st AS (SELECT side, v, CASE WHEN price IS NULL THEN 'null' WHEN trim(price, ' ') = '' THEN 'blank'
                            WHEN v IS NULL THEN 'unparsable' ELSE 'parsed' END AS status FROM p),
grid AS (SELECT s.side, t.status FROM (VALUES ('L'), ('R')) s(side),
         (VALUES ('null'), ('blank'), ('unparsable'), ('parsed')) t(status))
SELECT g.side, g.status, count(st.status) AS products,
  min(st.v) FILTER (WHERE g.status = 'parsed') AS min_value,
  max(st.v) FILTER (WHERE g.status = 'parsed') AS max_value
FROM grid g LEFT JOIN st ON g.side = st.side AND g.status = st.status GROUP BY g.side, g.status
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'left_products' AS table_name, 'primary_key' AS rule, 'id' AS column_name,
  (SELECT count(*) FROM (SELECT id FROM left_products GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'left_products', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM left_products
UNION ALL SELECT 'left_products', 'max_length', 'name', count(*) FILTER (WHERE length(name) > 500) FROM left_products
UNION ALL SELECT 'left_products', 'max_length', 'description', count(*) FILTER (WHERE length(description) > 2000) FROM left_products
UNION ALL SELECT 'left_products', 'max_length', 'price', count(*) FILTER (WHERE length(price) > 50) FROM left_products
UNION ALL SELECT 'right_products', 'primary_key', 'id',
  (SELECT count(*) FROM (SELECT id FROM right_products GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'right_products', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM right_products
UNION ALL SELECT 'right_products', 'max_length', 'name', count(*) FILTER (WHERE length(name) > 500) FROM right_products
UNION ALL SELECT 'right_products', 'max_length', 'description', count(*) FILTER (WHERE length(description) > 2000) FROM right_products
UNION ALL SELECT 'right_products', 'max_length', 'manufacturer', count(*) FILTER (WHERE length(manufacturer) > 200) FROM right_products
UNION ALL SELECT 'right_products', 'max_length', 'price', count(*) FILTER (WHERE length(price) > 50) FROM right_products
UNION ALL SELECT 'product_mapping', 'primary_key', 'left_id,right_id',
  (SELECT count(*) FROM (SELECT left_id, right_id FROM product_mapping GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'product_mapping', 'not_null', 'left_id', count(*) FILTER (WHERE left_id IS NULL) FROM product_mapping
UNION ALL SELECT 'product_mapping', 'not_null', 'right_id', count(*) FILTER (WHERE right_id IS NULL) FROM product_mapping
"""

ORPHAN_TRUTH_PAIRS_SQL = """
SELECT DISTINCT m.left_id, m.right_id,
  m.left_id NOT IN (SELECT id FROM left_products) AS left_missing,
  m.right_id NOT IN (SELECT id FROM right_products) AS right_missing
FROM product_mapping m
WHERE m.left_id NOT IN (SELECT id FROM left_products) OR m.right_id NOT IN (SELECT id FROM right_products)
"""

ORPHAN_VECTORS_SQL = f"""
WITH {_CLEAN}
SELECT 'L' AS side, product_id, model_id, count(*) AS vectors FROM left_vectors
WHERE product_id NOT IN (SELECT id FROM left_clean) GROUP BY ALL
UNION ALL
SELECT 'R', product_id, model_id, count(*) FROM right_vectors
WHERE product_id NOT IN (SELECT id FROM right_clean) GROUP BY ALL
"""

_CHANGES = """
ch AS (SELECT DISTINCT ON (change_id) *, lower(trim(op, ' ')) AS op_norm FROM left_updates),
valid AS (SELECT * FROM ch WHERE op_norm IN ('upsert', 'delete'))
"""

INVALID_LEFT_UPDATES_SQL = f"""
WITH {_CLEAN}, {_CHANGES}
SELECT change_id, id, op, changed_at,
  CASE WHEN op_norm NOT IN ('upsert', 'delete') THEN 'bad_op' ELSE 'unknown_delete' END AS reason
FROM ch
WHERE op_norm NOT IN ('upsert', 'delete')
   OR (op_norm = 'delete' AND id NOT IN (SELECT id FROM left_clean)
       AND id NOT IN (SELECT id FROM ch WHERE op_norm = 'upsert'))
"""

OVERTAKEN_LEFT_CHANGES_SQL = f"""
WITH {_CHANGES}
SELECT c.change_id, c.id, c.changed_at, c.received_at, min(d.change_id) AS newer_change_id
FROM valid c JOIN valid d ON c.id = d.id
  AND (d.changed_at > c.changed_at OR (d.changed_at = c.changed_at AND d.change_id > c.change_id))
  AND d.received_at < c.received_at
GROUP BY ALL
"""

STALE_LEFT_VECTORS_SQL = f"""
WITH {_CLEAN}, {_CHANGES}, {_CURRENT},
win AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (SELECT id FROM left_clean WHERE id NOT IN (SELECT id FROM win)
           UNION ALL SELECT id FROM win WHERE op_norm = 'upsert'),
latest_up AS (SELECT id, max(changed_at) AS changed_at FROM valid WHERE op_norm = 'upsert' GROUP BY id)
SELECT m.id, u.changed_at, c.embedded_at
FROM merged m JOIN latest_up u ON m.id = u.id
LEFT JOIN cur c ON c.side = 'L' AND c.product_id = m.id
WHERE c.embedded_at IS NULL OR u.changed_at > c.embedded_at
"""

_PRED = f"{_TRUTH}, pred AS (SELECT DISTINCT left_id, right_id FROM best)"

TRUE_POSITIVE_PAIRS_SQL = f"WITH {_CURRENT}, {_PAIRS}, {_PRED} SELECT * FROM pred INTERSECT SELECT * FROM truth"
FALSE_POSITIVE_PAIRS_SQL = f"WITH {_CURRENT}, {_PAIRS}, {_PRED} SELECT * FROM pred EXCEPT SELECT * FROM truth"
FALSE_NEGATIVE_PAIRS_SQL = f"WITH {_CURRENT}, {_PAIRS}, {_PRED} SELECT * FROM truth EXCEPT SELECT * FROM pred"
COVERED_LEFT_PRODUCTS_SQL = f"""
WITH {_CURRENT}, {_PAIRS}, {_PRED}
SELECT DISTINCT left_id FROM truth WHERE left_id IN (SELECT left_id FROM pred)
"""

def _sweep(pairs_view: str) -> str:
    """The quality report at thresholds 0.50 .. 0.99 over each left product's best pair of ``pairs_view``."""
    return f"""
top1 AS (SELECT left_id, right_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY left_id ORDER BY similarity DESC, right_id ASC) AS rn FROM {pairs_view})
  WHERE rn = 1),
levels AS (SELECT n / 100 AS t FROM range(50, 100) r(n)),
c AS (
  SELECT l.t,
    (SELECT count(*) FROM truth) AS g,
    count(b.left_id) AS p,
    count(b.left_id) FILTER (WHERE (b.left_id, b.right_id) IN (SELECT (left_id, right_id) FROM truth)) AS tp,
    (SELECT count(DISTINCT left_id) FROM truth) AS tl,
    count(b.left_id) FILTER (WHERE b.left_id IN (SELECT left_id FROM truth)) AS cov
  FROM levels l LEFT JOIN top1 b ON b.similarity >= l.t GROUP BY l.t)
SELECT t AS similarity_threshold, g AS total_ground_truth_pairs, p AS total_predicted_pairs, tp AS true_positives,
  p - tp AS false_positives, g - tp AS false_negatives,
  {_RATIO.format(n='tp', d='p')} AS precision, {_RATIO.format(n='tp', d='g')} AS recall,
  CASE WHEN p > 0 AND g > 0 THEN {_RATIO.format(n='2 * tp', d='p + g')} END AS f1,
  {_RATIO.format(n='cov', d='tl')} AS left_coverage
FROM c
"""


THRESHOLD_SWEEP_SQL = f"WITH {_CURRENT}, {_PAIRS}, {_TRUTH}, {_sweep('pairs')}"

TEXT_THRESHOLD_SWEEP_SQL = f"WITH {_CLEAN}, {_HASHED}, {_TEXT_PAIRS}, {_TRUTH}, {_sweep('tpairs')}"

TOP_K_HIT_RATE_SQL = f"""
WITH {_CURRENT}, {_PAIRS}, {_TRUTH},
ranked AS (SELECT left_id, right_id, row_number() OVER (PARTITION BY left_id ORDER BY similarity DESC, right_id ASC) AS rn
           FROM pairs),
hits AS (SELECT r.rn FROM truth t JOIN ranked r USING (left_id, right_id) WHERE r.rn <= 10),
ks AS (SELECT k FROM range(1, 11) r(k))
SELECT ks.k, count(h.rn) AS hits,
  {_RATIO.format(n='count(h.rn)', d='(SELECT count(*) FROM truth)')} AS recall_at_k
FROM ks LEFT JOIN hits h ON h.rn <= ks.k GROUP BY ks.k
"""

TRUTH_PAIR_SCORES_SQL = f"""
WITH {_CURRENT}, {_PAIRS}, {_TRUTH},
ranked AS (SELECT *, row_number() OVER (PARTITION BY left_id ORDER BY similarity DESC, right_id ASC) AS rn FROM pairs)
SELECT t.left_id, t.right_id, r.similarity, r.rn AS candidate_rank,
  CASE WHEN r.rn IS NOT NULL THEN r.rn = 1 END AS is_best
FROM truth t LEFT JOIN ranked r USING (left_id, right_id)
"""

MUTUAL_BEST_MATCHES_SQL = f"""
WITH {_CURRENT}, {_PAIRS},
rbest AS (SELECT right_id, left_id FROM (
  SELECT *, row_number() OVER (PARTITION BY right_id ORDER BY similarity DESC, left_id ASC) AS rn FROM pairs) WHERE rn = 1)
SELECT b.* FROM best b JOIN rbest r USING (left_id, right_id)
"""

UNMATCHED_LEFT_PRODUCTS_SQL = f"""
WITH {_CLEAN}, {_CURRENT}, {_PAIRS},
mx AS (SELECT left_id, max(similarity) AS s FROM pairs GROUP BY left_id)
SELECT c.id,
  CASE WHEN c.id NOT IN (SELECT product_id FROM lv) THEN 'no_vector'
       WHEN mx.s IS NULL THEN 'no_candidate' ELSE 'below_threshold' END AS reason,
  CASE WHEN c.id IN (SELECT product_id FROM lv) THEN mx.s END AS best_similarity
FROM left_clean c LEFT JOIN mx ON mx.left_id = c.id
WHERE c.id NOT IN (SELECT left_id FROM best)
"""

CONTESTED_RIGHT_PRODUCTS_SQL = f"""
WITH {_CURRENT}, {_PAIRS}
SELECT right_id, count(*) AS left_products, max(similarity) AS max_similarity FROM best
GROUP BY right_id HAVING count(*) >= 2
"""

BUCKET_PRECISION_SQL = f"""
WITH {_CURRENT}, {_PAIRS}, {_TRUTH},
g AS (SELECT b.*, CASE WHEN similarity >= t + 0.6 * (1.0 - t) THEN 'HIGH'
                       WHEN similarity >= t + 0.4 * (1.0 - t) THEN 'MEDIUM' ELSE 'LOW' END AS confidence_bucket
      FROM best b, thr)
SELECT confidence_bucket, count(*) AS matches,
  count(*) FILTER (WHERE (left_id, right_id) IN (SELECT (left_id, right_id) FROM truth)) AS true_positives,
  {_RATIO.format(n="count(*) FILTER (WHERE (left_id, right_id) IN (SELECT (left_id, right_id) FROM truth))", d='count(*)')}
    AS precision
FROM g GROUP BY confidence_bucket
"""

MATCH_RATE_BY_MANUFACTURER_SQL = f"""
WITH {_CLEAN}, {_CURRENT}, {_PAIRS},
per_right AS (SELECT right_id, count(*) AS n FROM best GROUP BY right_id)
SELECT lower(trim(r.manufacturer, ' ')) AS manufacturer_key, count(*) AS right_products,
  count(p.n) AS matched_right, coalesce(sum(p.n), 0) AS left_matches
FROM right_clean r LEFT JOIN per_right p ON p.right_id = r.id GROUP BY 1
"""

_COMPARISON = f"""
cmp AS (
  SELECT b.left_id, b.right_id, l.price AS left_price, r.price AS right_price,
    lower(trim(r.manufacturer, ' ')) AS manufacturer_key,
    {_PARSE.format(p='l.price')} AS lv, {_PARSE.format(p='r.price')} AS rv,
    CASE WHEN l.price IS NULL OR r.price IS NULL THEN 'INSUFFICIENT DATA'
         WHEN {_PARSE.format(p='l.price')} > {_PARSE.format(p='r.price')} THEN 'LEFT_OVERPRICED'
         WHEN {_PARSE.format(p='l.price')} < {_PARSE.format(p='r.price')} THEN 'RIGHT_OVERPRICED' END AS pricing_status
  FROM best b LEFT JOIN left_clean l ON b.left_id = l.id LEFT JOIN right_clean r ON b.right_id = r.id)
"""

PRICING_STATUS_COUNTS_SQL = f"""
WITH {_CLEAN}, {_CURRENT}, {_PAIRS}, {_COMPARISON}
SELECT pricing_status, count(*) AS matches,
  count(*) FILTER (WHERE pricing_status IS NULL AND lv IS NOT NULL AND rv IS NOT NULL AND lv = rv) AS equal_prices
FROM cmp GROUP BY pricing_status
"""

PRICE_DIFFERENCES_SQL = f"""
WITH {_CLEAN}, {_CURRENT}, {_PAIRS}, {_COMPARISON}
SELECT left_id, right_id, lv AS left_value, rv AS right_value, lv - rv AS difference,
  CASE WHEN rv <> 0 THEN (lv - rv) / rv END AS relative_difference
FROM cmp WHERE lv IS NOT NULL AND rv IS NOT NULL
"""

PRICE_COMPARISON_BY_MANUFACTURER_SQL = f"""
WITH {_CLEAN}, {_CURRENT}, {_PAIRS}, {_COMPARISON}
SELECT manufacturer_key, count(*) AS matches,
  count(*) FILTER (WHERE pricing_status = 'LEFT_OVERPRICED') AS left_overpriced,
  count(*) FILTER (WHERE pricing_status = 'RIGHT_OVERPRICED') AS right_overpriced,
  count(*) FILTER (WHERE pricing_status = 'INSUFFICIENT DATA') AS insufficient_data,
  count(*) FILTER (WHERE pricing_status IS NULL) AS undecided
FROM cmp GROUP BY manufacturer_key
"""

REEMBEDDING_DRIFT_SQL = f"""
WITH {_CURRENT},
earlier AS (
  SELECT m.side, m.product_id, m.embedded_at, m.embedding, c.embedded_at AS current_at, c.embedding AS ce
  FROM m JOIN cur c ON m.side = c.side AND m.product_id = c.product_id AND m.embedded_at < c.embedded_at),
prev_t AS (SELECT side, product_id, max(embedded_at) AS t FROM earlier GROUP BY ALL),
prev AS (
  SELECT e.side, e.product_id, e.current_at, e.embedded_at AS previous_at, any_value(e.embedding) AS pe,
    any_value(e.ce) AS ce,
    count(DISTINCT e.embedding) + max(CASE WHEN e.embedding IS NULL THEN 1 ELSE 0 END) AS n_distinct
  FROM earlier e JOIN prev_t p ON e.side = p.side AND e.product_id = p.product_id AND e.embedded_at = p.t
  GROUP BY e.side, e.product_id, e.current_at, e.embedded_at)
SELECT p.side, p.product_id, p.current_at, p.previous_at,
  list_inner_product(p.ce::DOUBLE[], p.pe::DOUBLE[])
    / (sqrt(list_inner_product(p.ce::DOUBLE[], p.ce::DOUBLE[])) * sqrt(list_inner_product(p.pe::DOUBLE[], p.pe::DOUBLE[])))
    AS drift_cosine
FROM prev p JOIN dims d ON p.side = d.side
WHERE p.n_distinct = 1 AND p.pe IS NOT NULL
  AND list_bool_and(list_transform(p.pe, lambda x: isfinite(x)))
  AND NOT list_bool_and(list_transform(p.pe, lambda x: x = 0))
  AND len(p.pe) = d.dim
"""

SORTED_TOP_K_SQL = TOP_K_MATCHES_SQL

FILTER_MATCHES_SQL = f"WITH {_CURRENT}, {_PAIRS} SELECT * FROM best WHERE similarity >= 0.9"

APPLY_SETTINGS_SQL = f"WITH {_CURRENT}, {_PAIRS} SELECT best.*, thr.t AS similarity_threshold FROM best, thr"

REBUILD_MATCHES_SQL = BEST_MATCHES_SQL

BEST_SCORE_HISTOGRAM_SQL = f"""
WITH {_CURRENT}, {_PAIRS}
SELECT floor(100 * s)::INTEGER AS bucket, count(*) AS left_products
FROM (SELECT left_id, max(similarity) AS s FROM pairs GROUP BY left_id) GROUP BY 1
"""

RIGHT_SELF_MATCHES_SQL = f"""
WITH {_CURRENT}, {_PAIRS},
self AS (
  SELECT a.product_id AS right_id, b.product_id AS other_right_id,
    list_inner_product(a.e, b.e) / (sqrt(list_inner_product(a.e, a.e)) * sqrt(list_inner_product(b.e, b.e)))
      AS similarity
  FROM rv a, rv b WHERE a.product_id <> b.product_id)
SELECT right_id, other_right_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY right_id ORDER BY similarity DESC, other_right_id ASC) AS rn FROM self)
WHERE rn = 1 AND similarity >= (SELECT t FROM thr)
"""

BEST_THRESHOLD_SQL = f"""
WITH sweep AS ({THRESHOLD_SWEEP_SQL}),
win AS (SELECT * FROM sweep WHERE f1 IS NOT NULL ORDER BY f1 DESC, similarity_threshold ASC LIMIT 1)
SELECT w.similarity_threshold, w.f1, w.precision, w.recall FROM (SELECT 1) one LEFT JOIN win w ON true
"""

# Current vectors, pairs and best matches of every model at once.
_PER_MODEL = """
mdims AS (
  SELECT side, model_id, len AS dim FROM (
    SELECT side, model_id, len(embedding) AS len, count(*) AS n FROM allvec WHERE embedding IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY side, model_id ORDER BY n DESC, len ASC) = 1),
mlatest AS (SELECT side, model_id, product_id, max(embedded_at) AS t FROM allvec GROUP BY ALL),
mat AS (
  SELECT v.side, v.model_id, v.product_id,
    count(DISTINCT v.embedding) + max(CASE WHEN v.embedding IS NULL THEN 1 ELSE 0 END) AS n_distinct,
    any_value(v.embedding) AS embedding
  FROM allvec v JOIN mlatest l ON v.side = l.side AND v.model_id = l.model_id AND v.product_id = l.product_id
    AND v.embedded_at = l.t
  GROUP BY ALL),
mcur AS (
  SELECT a.side, a.model_id, a.product_id, a.embedding::DOUBLE[] AS e FROM mat a
  JOIN mdims d ON a.side = d.side AND a.model_id = d.model_id
  WHERE a.n_distinct = 1 AND a.embedding IS NOT NULL
    AND list_bool_and(list_transform(a.embedding, lambda x: isfinite(x)))
    AND NOT list_bool_and(list_transform(a.embedding, lambda x: x = 0)) AND len(a.embedding) = d.dim),
mpairs AS (
  SELECT l.model_id, l.product_id AS left_id, r.product_id AS right_id,
    list_inner_product(l.e, r.e) / (sqrt(list_inner_product(l.e, l.e)) * sqrt(list_inner_product(r.e, r.e)))
      AS similarity
  FROM mcur l JOIN mcur r ON l.model_id = r.model_id AND l.side = 'L' AND r.side = 'R'),
mthr AS (SELECT max(similarity_threshold) AS t FROM match_settings),
mbest AS (
  SELECT model_id, left_id, right_id FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, left_id ORDER BY similarity DESC, right_id ASC) AS rn
    FROM mpairs) WHERE rn = 1 AND similarity >= (SELECT t FROM mthr)),
models AS (SELECT model_id FROM left_vectors INTERSECT SELECT model_id FROM right_vectors)
"""

MODEL_COMPARISON_SQL = f"""
WITH {_ALL_VECTORS}, {_PER_MODEL}, {_TRUTH},
counts AS (
  SELECT m.model_id,
    (SELECT count(*) FROM truth) AS g,
    (SELECT count(*) FROM mbest b WHERE b.model_id = m.model_id) AS p,
    (SELECT count(*) FROM mbest b JOIN truth t USING (left_id, right_id) WHERE b.model_id = m.model_id) AS tp,
    (SELECT count(DISTINCT left_id) FROM truth) AS tl,
    (SELECT count(DISTINCT t.left_id) FROM truth t JOIN mbest b ON b.left_id = t.left_id AND b.model_id = m.model_id)
      AS cov
  FROM models m)
SELECT c.model_id, (SELECT min(model_name) FROM model_registry r WHERE r.model_id = c.model_id) AS model_name,
  (SELECT t FROM mthr) AS similarity_threshold,
  g AS total_ground_truth_pairs, p AS total_predicted_pairs, tp AS true_positives,
  p - tp AS false_positives, g - tp AS false_negatives,
  {_RATIO.format(n='tp', d='p')} AS precision, {_RATIO.format(n='tp', d='g')} AS recall,
  CASE WHEN p > 0 AND g > 0 THEN {_RATIO.format(n='2 * tp', d='p + g')} END AS f1,
  {_RATIO.format(n='cov', d='tl')} AS left_coverage
FROM counts c
"""

_TEXT_GRADED = """
SELECT left_id, right_id, similarity, 'EMBEDDING_BASED' AS match_strategy,
  CASE WHEN similarity >= t + 0.6 * (1.0 - t) THEN 'HIGH'
       WHEN similarity >= t + 0.4 * (1.0 - t) THEN 'MEDIUM' ELSE 'LOW' END AS confidence_bucket,
  similarity AS final_confidence
FROM tbest, tthr
"""

MATCH_CATALOGS_SQL = f"WITH {_CLEAN}, {_HASHED}, {_TEXT_PAIRS} {_TEXT_GRADED}"

MATCH_CATALOGS_VECTORS_SQL = GRADED_MATCHES_SQL

TEXT_PRICE_COMPARISON_SQL = f"""
WITH {_CLEAN}, {_HASHED}, {_TEXT_PAIRS}
SELECT b.left_id, b.right_id, l.price AS left_price, r.price AS right_price,
  CASE WHEN l.price IS NULL OR r.price IS NULL THEN 'INSUFFICIENT DATA'
       WHEN {_PARSE.format(p='l.price')} > {_PARSE.format(p='r.price')} THEN 'LEFT_OVERPRICED'
       WHEN {_PARSE.format(p='l.price')} < {_PARSE.format(p='r.price')} THEN 'RIGHT_OVERPRICED' END AS pricing_status
FROM tbest b LEFT JOIN left_clean l ON b.left_id = l.id LEFT JOIN right_clean r ON b.right_id = r.id
"""

TEXT_MATCHING_METRICS_SQL = (
    f"WITH {_CLEAN}, {_HASHED}, {_TEXT_PAIRS}, best AS (SELECT * FROM tbest), thr AS (SELECT t FROM tthr), "
    f"{_COUNTS} {_METRICS_SELECT}"
)

REFRESH_EMBEDDINGS_SQL = f"""
WITH {_CLEAN}, {_RAW_HASHED},
chosen AS (SELECT min(r.model_id) AS model_id FROM model_registry r JOIN match_settings s ON r.model_name = s.default_model)
SELECT e.side, e.product_id, (SELECT model_id FROM chosen) AS model_id, e.clean_text, e.embedding FROM emb e
"""

EMBED_WITH_REGISTRY_MODEL_SQL = REFRESH_EMBEDDINGS_SQL

REFRESH_AND_REMATCH_SQL = f"WITH {_CLEAN}, {_RAW_HASHED}, {_TEXT_PAIRS} SELECT * FROM tbest"

LEFT_UPDATES_STREAM_SQL = APPLY_LEFT_UPDATES_SQL

SET_THRESHOLD_SQL = f"""
WITH {_CURRENT}, {_PAIRS}
SELECT left_id, right_id, similarity, 'EMBEDDING_BASED' AS match_strategy,
  CASE WHEN similarity >= 0.9 + 0.6 * (1.0 - 0.9) THEN 'HIGH'
       WHEN similarity >= 0.9 + 0.4 * (1.0 - 0.9) THEN 'MEDIUM' ELSE 'LOW' END AS confidence_bucket,
  similarity AS final_confidence
FROM best WHERE similarity >= 0.9
"""

SET_TOP_K_SQL = f"""
WITH {_CURRENT}, {_PAIRS}
SELECT 5::BIGINT AS k, count(DISTINCT right_id) AS max_k, 5 BETWEEN 1 AND count(DISTINCT right_id) AS is_valid FROM best
"""

RESCORE_PAIRS_SQL = PAIR_SCORES_SQL

REBUILD_TOP_K_SQL = TOP_K_MATCHES_SQL

TRUTH_CLUSTERS_SQL = f"""
WITH RECURSIVE {_TRUTH},
edges AS (SELECT ('L', left_id) AS a, ('R', right_id) AS b FROM truth
          UNION SELECT ('R', right_id), ('L', left_id) FROM truth),
walk(node, reach) AS (
  SELECT DISTINCT a, a FROM edges
  UNION SELECT w.node, e.b FROM walk w JOIN edges e ON e.a = w.reach),
comp AS (SELECT node, min(reach) AS root FROM walk GROUP BY node),
sizes AS (SELECT root, count(*) FILTER (WHERE node[1] = 'L') AS left_size,
                 count(*) FILTER (WHERE node[1] = 'R') AS right_size FROM comp GROUP BY root)
SELECT c.node[1] AS side, c.node[2] AS product_id, c.root[2] AS cluster_id, s.left_size, s.right_size
FROM comp c JOIN sizes s USING (root)
"""

LEFT_CATALOG_AS_OF_SQL = f"""
WITH {_CLEAN}, {_CHANGES},
x AS (SELECT make_timestamp((min(epoch_us(changed_at)) + max(epoch_us(changed_at))) // 2) AS t FROM left_updates),
upto AS (SELECT * FROM valid WHERE changed_at <= (SELECT t FROM x)),
win AS (SELECT * FROM upto QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id, name, description, price, NULL::TIMESTAMPTZ AS last_changed_at FROM left_clean
WHERE id NOT IN (SELECT id FROM win)
UNION ALL
SELECT id, name, description, price, changed_at FROM win WHERE op_norm = 'upsert'
"""

TEXT_PAIR_SCORES_SQL = f"WITH {_CLEAN}, {_HASHED}, {_TEXT_PAIRS} SELECT * FROM tpairs"

_MERGED_TEXT_BEST = f"""
win AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (SELECT id, name, description, price FROM left_clean WHERE id NOT IN (SELECT id FROM win)
           UNION ALL SELECT id, name, description, price FROM win WHERE op_norm = 'upsert'),
mtext AS (SELECT id AS product_id, {_LEFT_BATCH_TEXT} AS clean_text FROM merged),
mtoks AS (SELECT product_id, unnest(regexp_extract_all(lower(clean_text), '[a-z0-9]+')) AS t FROM mtext),
mhash AS (SELECT product_id, ('0x' || substr(md5(t), 1, 8))::BIGINT AS h FROM mtoks),
mpos AS (SELECT product_id, h % 128 AS pos, sum(CASE WHEN (h // 128) % 2 = 0 THEN 1 ELSE -1 END) AS v
         FROM mhash GROUP BY ALL),
mgrid AS (SELECT product_id, r.i FROM mtext, range(128) r(i)),
mdense AS (SELECT g.product_id, list(coalesce(p.v, 0)::DOUBLE ORDER BY g.i) AS e
           FROM mgrid g LEFT JOIN mpos p ON g.product_id = p.product_id AND g.i = p.pos GROUP BY ALL),
ml AS (SELECT * FROM mdense WHERE NOT list_bool_and(list_transform(e, lambda x: x = 0))),
mpairs2 AS (
  SELECT l.product_id AS left_id, r.product_id AS right_id,
    list_inner_product(l.e, r.e) / (sqrt(list_inner_product(l.e, l.e)) * sqrt(list_inner_product(r.e, r.e)))
      AS similarity
  FROM ml l, tr r),
after AS (
  SELECT left_id, right_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY left_id ORDER BY similarity DESC, right_id ASC) AS rn FROM mpairs2)
  WHERE rn = 1 AND similarity >= (SELECT t FROM tthr))
"""

INCREMENTAL_MATCH_STREAM_SQL = f"WITH {_CLEAN}, {_HASHED}, {_TEXT_PAIRS}, {_CHANGES}, {_MERGED_TEXT_BEST} SELECT * FROM after"

MATCH_CHANGES_AFTER_UPDATES_SQL = f"""
WITH {_CLEAN}, {_HASHED}, {_TEXT_PAIRS}, {_CHANGES}, {_MERGED_TEXT_BEST}
SELECT coalesce(o.left_id, n.left_id) AS left_id,
  CASE WHEN o.left_id IS NULL THEN 'added' WHEN n.left_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.right_id AS old_right_id, n.right_id AS new_right_id, o.similarity AS old_similarity, n.similarity AS new_similarity
FROM tbest o FULL JOIN after n ON o.left_id = n.left_id
WHERE o.left_id IS NULL OR n.left_id IS NULL OR o.right_id <> n.right_id
"""

MATCH_CLUSTERS_SQL = f"""
WITH RECURSIVE {_CURRENT}, {_PAIRS},
rbest AS (SELECT left_id, right_id FROM (
  SELECT *, row_number() OVER (PARTITION BY right_id ORDER BY similarity DESC, left_id ASC) AS rn FROM pairs)
  WHERE rn = 1 AND similarity >= (SELECT t FROM thr)),
links AS (SELECT left_id, right_id FROM best UNION SELECT left_id, right_id FROM rbest),
edges AS (SELECT ('L', left_id) AS a, ('R', right_id) AS b FROM links
          UNION SELECT ('R', right_id), ('L', left_id) FROM links),
walk(node, reach) AS (
  SELECT DISTINCT a, a FROM edges
  UNION SELECT w.node, e.b FROM walk w JOIN edges e ON e.a = w.reach),
comp AS (SELECT node, min(reach) AS root FROM walk GROUP BY node),
sizes AS (SELECT root, count(*) AS cluster_size FROM comp GROUP BY root)
SELECT c.node[1] AS side, c.node[2] AS product_id, c.root[2] AS cluster_id, s.cluster_size
FROM comp c JOIN sizes s USING (root)
"""

COMBINED_CATALOG_SQL = f"""
WITH {_CLEAN}, {_CURRENT}, {_PAIRS},
counted AS (SELECT left_id, right_id FROM best WHERE left_id IN (SELECT id FROM left_clean) AND right_id IN (SELECT id FROM right_clean)),
ids AS (
  SELECT 'both' AS availability, left_id, right_id FROM counted
  UNION ALL SELECT 'left_only', id, NULL FROM left_clean WHERE id NOT IN (SELECT left_id FROM counted)
  UNION ALL SELECT 'right_only', NULL, id FROM right_clean WHERE id NOT IN (SELECT right_id FROM counted))
SELECT availability, left_id, right_id, l.name AS left_name, r.name AS right_name, r.manufacturer, l.price AS left_price,
  r.price AS right_price, least({_PARSE.format(p='l.price')}, {_PARSE.format(p='r.price')}) AS lowest_price
FROM ids LEFT JOIN left_clean l ON left_id = l.id LEFT JOIN right_clean r ON right_id = r.id
"""


def _status(left: str) -> str:
    lv, rv = _PARSE.format(p=left), _PARSE.format(p="right_price")
    return (f"CASE WHEN {left} IS NULL OR right_price IS NULL THEN 'INSUFFICIENT DATA' WHEN {lv} > {rv} THEN 'LEFT_OVERPRICED' "
            f"WHEN {lv} < {rv} THEN 'RIGHT_OVERPRICED' END")


PRICE_LEAD_CHANGES_SQL = f"""
WITH {_CLEAN}, {_CURRENT}, {_PAIRS}, {_CHANGES},
moves AS (
  SELECT change_id, left_id, right_id, changed_at, r.price AS right_price,
    CASE WHEN row_number() OVER w = 1 THEN l.price ELSE lag(CASE WHEN op_norm = 'upsert' THEN v.price END) OVER w END AS old_price,
    CASE WHEN op_norm = 'upsert' THEN v.price END AS new_price
  FROM valid v JOIN best ON v.id = left_id LEFT JOIN left_clean l ON left_id = l.id LEFT JOIN right_clean r ON right_id = r.id
  WINDOW w AS (PARTITION BY v.id ORDER BY changed_at, change_id))
SELECT change_id, left_id, right_id, changed_at, old_price, new_price, {_status('old_price')} AS old_status,
  {_status('new_price')} AS new_status
FROM moves WHERE {_status('old_price')} IS DISTINCT FROM {_status('new_price')}
"""

_CODES = """
SELECT id, unnest(list_distinct(list_filter(
  list_transform(regexp_extract_all({text}, '[a-z0-9-]+'), lambda x: replace(x, '-', '')),
  lambda x: length(x) >= 5 AND regexp_matches(x, '[a-z]') AND regexp_matches(x, '[0-9]')))) AS code
FROM {table}"""

LAYERED_MATCHES_SQL = f"""
WITH {_CLEAN}, {_CURRENT}, {_PAIRS},
lcodes AS ({_CODES.format(text=_LEFT_BATCH_TEXT, table='left_clean')}),
rcodes AS ({_CODES.format(text=_RIGHT_BATCH_TEXT, table='right_clean')}),
shared AS (SELECT l.id AS left_id, r.id AS right_id, count(*) AS n FROM lcodes l JOIN rcodes r ON l.code = r.code GROUP BY ALL),
coded AS (
  SELECT left_id, right_id, similarity FROM shared LEFT JOIN pairs USING (left_id, right_id)
  QUALIFY row_number() OVER (PARTITION BY left_id ORDER BY n DESC, round(similarity, 9) DESC NULLS LAST, right_id) = 1)
SELECT left_id, right_id, 'CODE_BASED' AS match_strategy, similarity FROM coded
UNION ALL
SELECT left_id, right_id, 'EMBEDDING_BASED', similarity FROM best WHERE left_id NOT IN (SELECT left_id FROM coded)"""

REFERENCE_SQL = {
    "load_left_catalog": LOAD_LEFT_CATALOG_SQL,
    "load_right_catalog": LOAD_RIGHT_CATALOG_SQL,
    "conflicting_catalog_ids": CONFLICTING_CATALOG_IDS_SQL,
    "distinct_truth_pairs": DISTINCT_TRUTH_PAIRS_SQL,
    "canonical_text_left": CANONICAL_TEXT_LEFT_SQL,
    "canonical_text_right": CANONICAL_TEXT_RIGHT_SQL,
    "canonical_text_raw": CANONICAL_TEXT_RAW_SQL,
    "parse_prices": PARSE_PRICES_SQL,
    "current_vectors": CURRENT_VECTORS_SQL,
    "pair_scores": PAIR_SCORES_SQL,
    "best_matches": BEST_MATCHES_SQL,
    "top_k_matches": TOP_K_MATCHES_SQL,
    "graded_matches": GRADED_MATCHES_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "matching_metrics": MATCHING_METRICS_SQL,
    "price_comparison": PRICE_COMPARISON_SQL,
    "apply_left_updates": APPLY_LEFT_UPDATES_SQL,
    "change_feed_latency": CHANGE_FEED_LATENCY_SQL,
    "hashed_embeddings": HASHED_EMBEDDINGS_SQL,
    "text_best_matches": TEXT_BEST_MATCHES_SQL,
    "tied_best_matches": TIED_BEST_MATCHES_SQL,
    "vector_quality_report": VECTOR_QUALITY_REPORT_SQL,
    "price_quality_report": PRICE_QUALITY_REPORT_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "orphan_truth_pairs": ORPHAN_TRUTH_PAIRS_SQL,
    "orphan_vectors": ORPHAN_VECTORS_SQL,
    "invalid_left_updates": INVALID_LEFT_UPDATES_SQL,
    "overtaken_left_changes": OVERTAKEN_LEFT_CHANGES_SQL,
    "stale_left_vectors": STALE_LEFT_VECTORS_SQL,
    "true_positive_pairs": TRUE_POSITIVE_PAIRS_SQL,
    "false_positive_pairs": FALSE_POSITIVE_PAIRS_SQL,
    "false_negative_pairs": FALSE_NEGATIVE_PAIRS_SQL,
    "covered_left_products": COVERED_LEFT_PRODUCTS_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "top_k_hit_rate": TOP_K_HIT_RATE_SQL,
    "truth_pair_scores": TRUTH_PAIR_SCORES_SQL,
    "mutual_best_matches": MUTUAL_BEST_MATCHES_SQL,
    "unmatched_left_products": UNMATCHED_LEFT_PRODUCTS_SQL,
    "contested_right_products": CONTESTED_RIGHT_PRODUCTS_SQL,
    "bucket_precision": BUCKET_PRECISION_SQL,
    "match_rate_by_manufacturer": MATCH_RATE_BY_MANUFACTURER_SQL,
    "pricing_status_counts": PRICING_STATUS_COUNTS_SQL,
    "price_differences": PRICE_DIFFERENCES_SQL,
    "price_comparison_by_manufacturer": PRICE_COMPARISON_BY_MANUFACTURER_SQL,
    "reembedding_drift": REEMBEDDING_DRIFT_SQL,
    "sorted_top_k": SORTED_TOP_K_SQL,
    "filter_matches": FILTER_MATCHES_SQL,
    "apply_settings": APPLY_SETTINGS_SQL,
    "rebuild_matches": REBUILD_MATCHES_SQL,
    "best_score_histogram": BEST_SCORE_HISTOGRAM_SQL,
    "right_self_matches": RIGHT_SELF_MATCHES_SQL,
    "best_threshold": BEST_THRESHOLD_SQL,
    "model_comparison": MODEL_COMPARISON_SQL,
    "layered_matches": LAYERED_MATCHES_SQL,
    "match_catalogs": MATCH_CATALOGS_SQL,
    "match_catalogs_vectors": MATCH_CATALOGS_VECTORS_SQL,
    "text_price_comparison": TEXT_PRICE_COMPARISON_SQL,
    "text_matching_metrics": TEXT_MATCHING_METRICS_SQL,
    "refresh_embeddings": REFRESH_EMBEDDINGS_SQL,
    "embed_with_registry_model": EMBED_WITH_REGISTRY_MODEL_SQL,
    "refresh_and_rematch": REFRESH_AND_REMATCH_SQL,
    "left_updates_stream": LEFT_UPDATES_STREAM_SQL,
    "set_threshold": SET_THRESHOLD_SQL,
    "set_top_k": SET_TOP_K_SQL,
    "rescore_pairs": RESCORE_PAIRS_SQL,
    "rebuild_top_k": REBUILD_TOP_K_SQL,
    "truth_clusters": TRUTH_CLUSTERS_SQL,
    "left_catalog_as_of": LEFT_CATALOG_AS_OF_SQL,
    "text_pair_scores": TEXT_PAIR_SCORES_SQL,
    "incremental_match_stream": INCREMENTAL_MATCH_STREAM_SQL,
    "match_changes_after_updates": MATCH_CHANGES_AFTER_UPDATES_SQL,
    "match_clusters": MATCH_CLUSTERS_SQL,
    "text_threshold_sweep": TEXT_THRESHOLD_SWEEP_SQL,
}
