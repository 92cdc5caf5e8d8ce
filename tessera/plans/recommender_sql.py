"""Reference SQL for the recommender jobs, written over long-form rows (one row per entity and
category) so it shares no array code with the DataFrame implementation. The statements use
only standard SQL plus ``list``/``unnest``/``string_agg`` and run on DuckDB with the source
tables registered as views under their own names; the test suite compares each job with its
statement."""

from __future__ import annotations

# Dense ratings: best grade score, else 1.5 when the category is offered, else 0.
_RATINGS = """
ents AS (SELECT DISTINCT scode AS school_id FROM discipline_ranking),
cats AS (SELECT DISTINCT mid AS c_code FROM major),
gr AS (
  SELECT d.scode AS school_id, m.mid AS c_code,
         max(CASE d.result WHEN 'A+' THEN 9.9 WHEN 'A' THEN 9.65 WHEN 'A-' THEN 9.25
                           WHEN 'B+' THEN 8.5 WHEN 'B' THEN 7.5 WHEN 'B-' THEN 6.5
                           WHEN 'C+' THEN 5.5 WHEN 'C' THEN 4.5 WHEN 'C-' THEN 3.5 ELSE 0 END) AS g
  FROM discipline_ranking d JOIN major m ON d.xid = m.id GROUP BY 1, 2),
pres AS (SELECT DISTINCT school_id, class_id AS c_code FROM college_major),
r AS (
  SELECT e.school_id, c.c_code,
         CAST(CASE WHEN gr.g > 0 THEN gr.g WHEN pres.school_id IS NOT NULL THEN 1.5 ELSE 0 END AS DOUBLE) AS rating
  FROM ents e CROSS JOIN cats c
  LEFT JOIN gr ON gr.school_id = e.school_id AND gr.c_code = c.c_code
  LEFT JOIN pres ON pres.school_id = e.school_id AND pres.c_code = c.c_code),
st AS (
  SELECT school_id, count(*) AS n, avg(rating) AS mu, sqrt(var_pop(rating)) AS sigma,
         sqrt(sum(rating * rating)) AS norm
  FROM r GROUP BY 1)
"""

_PAIRS = """
rk AS (
  SELECT school_id, c_code,
         rank() OVER (PARTITION BY school_id ORDER BY rating)
           + (count(*) OVER (PARTITION BY school_id, rating) - 1) / 2.0 AS rk
  FROM r),
rks AS (SELECT school_id, avg(rk) AS rmu, sqrt(var_pop(rk)) AS rsigma FROM rk GROUP BY 1),
cm AS (SELECT c_code, avg(rating) AS m FROM r GROUP BY 1),
xp AS (SELECT r.school_id, r.c_code, r.rating * (st.mu - cm.m) AS xp
       FROM r JOIN st USING (school_id) JOIN cm USING (c_code)),
xps AS (SELECT school_id, sqrt(sum(xp * xp)) AS pnorm FROM xp GROUP BY 1),
pr AS (
  SELECT a.school_id, b.school_id AS other_id,
         sum(a.rating * b.rating) AS dot,
         sum(abs(a.rating - b.rating)) AS l1,
         sum((a.rating - b.rating) * (a.rating - b.rating)) AS l2sq,
         max(abs(a.rating - b.rating)) AS linf,
         sum((a.rating - sa.mu) * (b.rating - sb.mu)) AS dot_c,
         sum((ra.rk - qa.rmu) * (rb.rk - qb.rmu)) AS dot_r,
         sum(pa.xp * pb.xp) AS dot_p
  FROM r a JOIN r b ON a.c_code = b.c_code AND a.school_id <> b.school_id
  JOIN st sa ON sa.school_id = a.school_id JOIN st sb ON sb.school_id = b.school_id
  JOIN rk ra ON ra.school_id = a.school_id AND ra.c_code = a.c_code
  JOIN rk rb ON rb.school_id = b.school_id AND rb.c_code = b.c_code
  JOIN rks qa ON qa.school_id = a.school_id JOIN rks qb ON qb.school_id = b.school_id
  JOIN xp pa ON pa.school_id = a.school_id AND pa.c_code = a.c_code
  JOIN xp pb ON pb.school_id = b.school_id AND pb.c_code = b.c_code
  GROUP BY 1, 2),
sims AS (
  SELECT pr.school_id, pr.other_id,
    pr.dot_c / nullif(sa.n * sa.sigma * sb.sigma, 0) AS pearson,
    pr.dot_r / nullif(sa.n * qa.rsigma * qb.rsigma, 0) AS spearman,
    1 / (1 + pr.l1) AS manhattan,
    1 / (1 + sqrt(pr.l2sq)) AS euclidean,
    pr.dot / nullif(sa.norm * sb.norm, 0) AS cosine,
    sa.n - pr.l1 / 5.0 AS quasi,
    1 / (1 + pr.linf) AS chebyshev,
    (1 - sqrt(pr.l2sq) / nullif(sa.norm + sb.norm, 0)) / (1 + exp(abs(sa.mu - sb.mu) * (sa.sigma - sb.sigma))) AS itr,
    (1 - sqrt(pr.l2sq) / nullif(sa.norm + sb.norm, 0)) / (1 + exp(abs(sa.mu - sb.mu) * abs(sa.sigma - sb.sigma))) AS itr_symmetric,
    (pr.dot / nullif(sa.norm * sb.norm, 0)) * (pr.dot_c / nullif(sa.n * sa.sigma * sb.sigma, 0)) AS ac,
    (1 / (1 + sqrt(pr.l2sq))) * (1 / (1 + exp(abs((sa.mu - sb.mu) * (sa.sigma - sb.sigma))))) AS ier,
    0.4 * cos(abs(sa.mu - sb.mu) * abs(sa.sigma - sb.sigma)) + 0.6 * pr.dot_p / nullif(pa.pnorm * pb.pnorm, 0) AS ipwr
  FROM pr JOIN st sa ON sa.school_id = pr.school_id JOIN st sb ON sb.school_id = pr.other_id
  JOIN rks qa ON qa.school_id = pr.school_id JOIN rks qb ON qb.school_id = pr.other_id
  JOIN xps pa ON pa.school_id = pr.school_id JOIN xps pb ON pb.school_id = pr.other_id)
"""

_IER_TOP20 = """
nb AS (
  SELECT * FROM (
    SELECT school_id, other_id AS neighbour_id, ier AS sim,
           row_number() OVER (PARTITION BY school_id ORDER BY round(ier, 12) DESC, other_id) AS rank
    FROM sims WHERE ier IS NOT NULL) WHERE rank <= 20)
"""

_RULES = """
bs AS (
  SELECT school_id, coalesce(class_id, 0) AS class_id, list_sort(list_distinct(list(mcode))) AS items
  FROM all_college_major GROUP BY 1, 2),
tr AS (SELECT class_id, items, row_number() OVER () AS tid FROM (SELECT DISTINCT class_id, items FROM bs)),
cat AS (SELECT DISTINCT class_id, mcode FROM class_major),
act AS (SELECT * FROM cat WHERE class_id IN (SELECT class_id FROM tr)),
ti AS (SELECT DISTINCT t.tid, t.class_id, u.mcode
       FROM tr t, unnest(t.items) AS u(mcode)
       WHERE EXISTS (SELECT 1 FROM cat c WHERE c.class_id = t.class_id AND c.mcode = u.mcode)),
sup AS (SELECT a.class_id, a.mcode, count(ti.tid) AS baskets
        FROM act a LEFT JOIN ti ON ti.class_id = a.class_id AND ti.mcode = a.mcode GROUP BY 1, 2),
pc AS (SELECT x.class_id, x.mcode, y.mcode AS other_mcode, count(*) AS pairs
       FROM ti x JOIN ti y ON x.tid = y.tid GROUP BY 1, 2, 3),
ps AS (SELECT a.class_id, a.mcode, b.mcode AS other_mcode, coalesce(pc.pairs, 0) AS pairs
       FROM act a JOIN act b ON a.class_id = b.class_id
       LEFT JOIN pc ON pc.class_id = a.class_id AND pc.mcode = a.mcode AND pc.other_mcode = b.mcode),
rl AS (SELECT class_id, mcode, other_mcode, pairs,
              row_number() OVER (PARTITION BY class_id, mcode ORDER BY pairs DESC, other_mcode) AS ord
       FROM ps)
"""

_RECOMMEND = """
kk AS (SELECT school_id, count(*) AS k_len FROM nb GROUP BY 1),
req AS (
  SELECT DISTINCT a.school_id, a.class_id, a.mcode FROM all_college_major a
  WHERE a.mcode IS NOT NULL
    AND EXISTS (SELECT 1 FROM r WHERE r.school_id = a.school_id AND r.c_code = a.class_id)
    AND EXISTS (SELECT 1 FROM cat WHERE cat.class_id = a.class_id AND cat.mcode = a.mcode)),
cells AS (SELECT DISTINCT school_id, class_id FROM req),
fo1 AS (
  SELECT c.school_id, c.class_id, nb.neighbour_id, nb.rank, kk.k_len,
         1 / (1 + abs(rv.rating - ru.rating)) AS closeness
  FROM cells c JOIN nb ON nb.school_id = c.school_id JOIN kk ON kk.school_id = c.school_id
  JOIN r ru ON ru.school_id = c.school_id AND ru.c_code = c.class_id
  JOIN r rv ON rv.school_id = nb.neighbour_id AND rv.c_code = c.class_id),
fo2 AS (SELECT *, row_number() OVER (PARTITION BY school_id, class_id ORDER BY closeness DESC, rank) AS order_pos FROM fo1),
fo3 AS (SELECT *, CAST((k_len - rank + 1) * (k_len - order_pos + 1) AS BIGINT) AS fused FROM fo2),
fo AS (SELECT *, row_number() OVER (PARTITION BY school_id, class_id ORDER BY fused DESC, rank) AS position FROM fo3),
offer AS (SELECT DISTINCT school_id, class_id, mcode FROM all_college_major WHERE mcode IS NOT NULL),
per_nb AS (
  SELECT q.school_id, q.class_id, q.mcode, fo.neighbour_id, fo.position,
         (SELECT string_agg(rl.other_mcode, ',' ORDER BY rl.ord) FROM rl
          WHERE rl.class_id = q.class_id AND rl.mcode = q.mcode
            AND EXISTS (SELECT 1 FROM offer o WHERE o.school_id = fo.neighbour_id
                        AND o.class_id = q.class_id AND o.mcode = rl.other_mcode)) AS items
  FROM req q JOIN fo ON fo.school_id = q.school_id AND fo.class_id = q.class_id),
rec AS (
  SELECT q.school_id, q.class_id, q.mcode,
         coalesce((SELECT string_agg(CAST(p.neighbour_id AS VARCHAR) || ':' || coalesce(p.items, ''), '-' ORDER BY p.position)
                   FROM per_nb p WHERE p.school_id = q.school_id AND p.class_id = q.class_id AND p.mcode = q.mcode), '') AS recommend
  FROM req q)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


COLLEGE_MAJOR_RATING_SQL = _with(_RATINGS) + "SELECT school_id, c_code, rating FROM r"

ENTITY_STATS_SQL = _with(_RATINGS) + "SELECT school_id, n, mu AS mean, sigma, norm FROM st"

CATEGORY_MEANS_SQL = _with(_RATINGS) + "SELECT c_code, avg(rating) AS mean_rating FROM r GROUP BY 1"

UNSCORED_GRADES_SQL = """
SELECT d.scode, d.xid, d.result,
       CASE WHEN NOT EXISTS (SELECT 1 FROM major m WHERE m.id = d.xid) THEN 'subject' ELSE 'grade' END AS reason,
       count(*) AS count
FROM discipline_ranking d
WHERE NOT EXISTS (SELECT 1 FROM major m WHERE m.id = d.xid)
   OR d.result IS NULL OR d.result NOT IN ('A+', 'A', 'A-', 'B+', 'B', 'B-', 'C+', 'C', 'C-')
GROUP BY 1, 2, 3
"""

RATING_ENRICHMENT_SQL = _with(_RATINGS) + """
SELECT a.school_id, a.class_id, a.mcode, r.rating
FROM all_college_major a JOIN r ON r.school_id = a.school_id AND r.c_code = a.class_id
"""

SIMILARITY_SQL = {
    m: _with(_RATINGS, _PAIRS) + f"SELECT school_id, other_id, {m} AS sim FROM sims"
    for m in ("pearson", "spearman", "manhattan", "euclidean", "cosine", "quasi", "chebyshev",
              "itr", "itr_symmetric", "ac", "ier", "ipwr")
}

SIMILAR_SCHOOLS_SQL = _with(_RATINGS, _PAIRS, _IER_TOP20) + "SELECT school_id, CAST(rank AS INTEGER) AS rank, neighbour_id, sim FROM nb"

NEIGHBOURS_ALL_MEASURES_SQL = _with(_RATINGS, _PAIRS) + """
SELECT measure, school_id, CAST(rank AS INTEGER) AS rank, neighbour_id, sim FROM (
  SELECT measure, school_id, other_id AS neighbour_id, sim,
         row_number() OVER (PARTITION BY measure, school_id ORDER BY round(sim, 12) DESC, other_id) AS rank
  FROM (UNPIVOT (SELECT school_id, other_id, pearson, spearman, manhattan, euclidean, cosine, quasi,
                        chebyshev, itr, ac, ier, ipwr FROM sims)
        ON pearson, spearman, manhattan, euclidean, cosine, quasi, chebyshev, itr, ac, ier, ipwr
        INTO NAME measure VALUE sim)
  WHERE sim IS NOT NULL) WHERE rank <= 50
"""

MCODE_SETS_SQL = """
SELECT school_id, coalesce(class_id, 0) AS class_id,
       coalesce(string_agg(DISTINCT mcode, ',' ORDER BY mcode), '') AS mcode_set
FROM all_college_major GROUP BY 1, 2
"""

ITEM_SUPPORT_SQL = _with(_RULES) + "SELECT class_id, mcode, baskets, greatest(baskets, 1) AS support FROM sup"

PAIR_SUPPORT_SQL = _with(_RULES) + "SELECT class_id, mcode, other_mcode, pairs FROM ps"

RULE_CONFIDENCE_SQL = _with(_RULES) + """
SELECT rl.class_id, rl.mcode, rl.other_mcode AS consequent,
       rl.pairs / greatest(sup.baskets, 1) AS confidence, CAST(rl.ord AS INTEGER) AS rank
FROM rl JOIN sup ON sup.class_id = rl.class_id AND sup.mcode = rl.mcode
"""

MAJOR_RULES_SQL = _with(_RULES) + """
SELECT class_id, mcode, string_agg(other_mcode, ',' ORDER BY ord) AS confidence FROM rl GROUP BY 1, 2
"""

SCHOOL_MAJOR_RECOMMENDATIONS_SQL = _with(_RATINGS, _PAIRS, _IER_TOP20, _RULES, _RECOMMEND) + """
SELECT school_id, class_id, mcode, recommend FROM rec
"""

FUSED_NEIGHBOUR_ORDER_SQL = _with(_RATINGS, _PAIRS, _IER_TOP20, _RULES, _RECOMMEND) + """
SELECT school_id, class_id, neighbour_id, CAST(rank AS INTEGER) AS rank, closeness,
       CAST(order_pos AS INTEGER) AS order_pos, fused, CAST(position AS INTEGER) AS position FROM fo
"""

UNSERVABLE_REQUESTS_SQL = _with(_RATINGS) + """
SELECT DISTINCT a.school_id, a.class_id, a.mcode,
       CASE WHEN NOT EXISTS (SELECT 1 FROM class_major c WHERE c.class_id = a.class_id) THEN 'category' ELSE 'item' END AS reason
FROM all_college_major a
WHERE a.mcode IS NOT NULL
  AND EXISTS (SELECT 1 FROM r WHERE r.school_id = a.school_id AND r.c_code = a.class_id)
  AND NOT EXISTS (SELECT 1 FROM class_major c WHERE c.class_id = a.class_id AND c.mcode = a.mcode)
"""

_PRED = """
pd AS (
  SELECT u.school_id, u.c_code, u.rating,
         su.mu + sum(nb.sim * (v.rating - sv.mu)) / nullif(sum(nb.sim), 0) AS pred
  FROM r u JOIN st su ON su.school_id = u.school_id
  LEFT JOIN nb ON nb.school_id = u.school_id
  LEFT JOIN r v ON v.school_id = nb.neighbour_id AND v.c_code = u.c_code
  LEFT JOIN st sv ON sv.school_id = nb.neighbour_id
  GROUP BY u.school_id, u.c_code, u.rating, su.mu),
em AS (
  SELECT pd.school_id,
    CASE WHEN count(pred) = count(*) THEN avg(abs(rating - pred)) END AS mae,
    CASE WHEN count(pred) = count(*) THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse,
    CASE WHEN count(pred) = count(*) THEN 1 - sum((rating - pred) * (rating - pred)) / nullif(sum((rating - st.mu) * (rating - st.mu)), 0) END AS r_squared,
    count(*) FILTER (WHERE rating >= 1 AND round(pred, 6) >= 1) AS tp,
    count(*) FILTER (WHERE rating < 1 AND round(pred, 6) >= 1) AS fp,
    count(*) FILTER (WHERE rating < 1 AND round(pred, 6) < 1) AS tn,
    count(*) FILTER (WHERE rating >= 1 AND round(pred, 6) < 1) AS fn,
    count(pred) = count(*) AS ok
  FROM pd JOIN st USING (school_id) GROUP BY 1),
em2 AS (
  SELECT school_id, mae, rmse, r_squared,
    CASE WHEN ok THEN tp / nullif(tp + fp, 0) END AS p,
    CASE WHEN ok THEN tp / nullif(tp + tn, 0) END AS r,
    CASE WHEN ok THEN tp / nullif(tp + fn, 0) END AS recall_std
  FROM em),
em3 AS (
  SELECT school_id, mae, rmse, r_squared, p, r, 2 * p * r / nullif(p + r, 0) AS f1, recall_std,
         2 * p * recall_std / nullif(p + recall_std, 0) AS f1_std
  FROM em2)
"""

PREDICT_RATINGS_SQL = _with(_RATINGS, _PAIRS, _IER_TOP20, _PRED) + "SELECT school_id, c_code, rating, pred FROM pd"

ENTITY_PREDICTION_ERRORS_SQL = _with(_RATINGS, _PAIRS, _IER_TOP20, _PRED) + """
SELECT school_id, mae, rmse, r_squared, p, r, f1, recall_std, f1_std FROM em3
"""

EVALUATION_SUMMARY_SQL = _with(_RATINGS, _PAIRS, _IER_TOP20, _PRED) + """
SELECT 'ier' AS method, 20 AS neighbour_num,
  CASE WHEN count(mae) = count(*) THEN sum(mae) / count(*) END AS mae,
  CASE WHEN count(rmse) = count(*) THEN sum(rmse) / count(*) END AS rmse,
  CASE WHEN count(r_squared) = count(*) THEN sum(r_squared) / count(*) END AS r_squared,
  CASE WHEN count(p) = count(*) THEN sum(p) / count(*) END AS p,
  CASE WHEN count(r) = count(*) THEN sum(r) / count(*) END AS r,
  CASE WHEN count(f1) = count(*) THEN sum(f1) / count(*) END AS f1,
  CASE WHEN count(recall_std) = count(*) THEN sum(recall_std) / count(*) END AS recall_std,
  CASE WHEN count(f1_std) = count(*) THEN sum(f1_std) / count(*) END AS f1_std
FROM em3
"""
