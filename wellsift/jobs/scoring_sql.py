"""DuckDB reference queries for the scoring jobs."""

from wellsift.jobs.common_sql import WITH_TABLES, each, unpivot
from wellsift.jobs.scoring import TOKEN_COLUMNS
from wellsift.waterpoints import CORE_FEATURES, MEASUREMENTS

_CLASS_PRIORS_CTE = "sizes AS (SELECT class, count(*) AS n, ln(n / sum(n) OVER ()) AS prior FROM labelled GROUP BY class)"

# Final SELECT for a query that defines an `evidence` CTE with columns (id, class, log_likelihood).
_PREDICTION_SELECT = f"""
SELECT id, first(class ORDER BY round(score, 10) DESC, class) AS predicted,
       {each("max(score) FILTER (class = @) AS score_@", range(3))}
FROM (SELECT id, class, prior + coalesce(log_likelihood, 0) AS score
      FROM scoring LEFT JOIN sizes ON true LEFT JOIN evidence USING (id, class))
GROUP BY id"""

_IMPUTED_MEASURES = each(
    "coalesce(@, (SELECT avg(@) FROM labelled), 0) AS @", MEASUREMENTS
)
_BINARISED_MEASURES = f"* REPLACE ({each("if(@ > 0, 'set', NULL) AS @", MEASUREMENTS)})"

NEIGHBOUR_VOTES = f"""{WITH_TABLES},
voters AS MATERIALIZED (SELECT id, class, {_IMPUTED_MEASURES} FROM labelled),
points AS MATERIALIZED (SELECT id, {_IMPUTED_MEASURES} FROM scoring),
units AS (SELECT {each("coalesce(nullif(stddev_pop(@), 0), 1) AS @", MEASUREMENTS)} FROM labelled),
nearest AS (
    SELECT p.id, min_by(v.id, ({each("((p.@ - v.@) / units.@) ** 2", MEASUREMENTS, " + ")}, v.id), 5) AS neighbour_ids
    FROM points p, voters v, units GROUP BY p.id),
votes AS (
    SELECT p.id, class, count(*) AS n
    FROM (SELECT id, unnest(neighbour_ids) AS voter FROM nearest) p JOIN voters v ON v.id = voter GROUP BY ALL)
SELECT id, first(class ORDER BY n DESC, class) AS predicted, neighbour_ids
FROM nearest JOIN votes USING (id) GROUP BY id, neighbour_ids"""

GAUSSIAN_SCORES = f"""{WITH_TABLES}, {_CLASS_PRIORS_CTE},
cells AS {unpivot("labelled", MEASUREMENTS, "class")},
means AS (SELECT feature, avg(value) AS mean FROM cells GROUP BY feature HAVING min(value) < max(value)),
filled AS (SELECT feature, class, coalesce(value, mean) AS x FROM cells JOIN means USING (feature)),
densities AS (
    SELECT feature, class, avg(x) AS centre,
           var_pop(x) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM filled GROUP BY feature)) AS spread
    FROM filled GROUP BY feature, class),
evidence AS (
    SELECT id, class,
           sum(-ln(2 * pi() * spread) / 2 - (coalesce(value, mean) - centre) ** 2 / (2 * spread)) AS log_likelihood
    FROM {unpivot("scoring", MEASUREMENTS)} JOIN means USING (feature) JOIN densities USING (feature) GROUP BY ALL)
{_PREDICTION_SELECT}"""

BERNOULLI_SCORES = f"""{WITH_TABLES}, {_CLASS_PRIORS_CTE},
tokens AS {unpivot(f"(SELECT {_BINARISED_MEASURES} FROM labelled)", CORE_FEATURES.features, "class")},
coins AS (
    SELECT feature, value AS token, sizes.class, (count(*) FILTER (tokens.class = sizes.class) + 1) / (n + 2) AS p
    FROM tokens, sizes WHERE value IS NOT NULL GROUP BY feature, value, sizes.class, n),
evidence AS (
    SELECT id, class, sum(ln(if(value = token, p, 1 - p))) AS log_likelihood
    FROM {unpivot(f"(SELECT {_BINARISED_MEASURES} FROM scoring)", CORE_FEATURES.features)} JOIN coins USING (feature)
    GROUP BY ALL)
{_PREDICTION_SELECT}"""

MULTINOMIAL_SCORES = f"""{WITH_TABLES}, {_CLASS_PRIORS_CTE},
counts AS (
    SELECT feature, value, sizes.class, count(*) FILTER (tokens.class = sizes.class) AS k
    FROM {unpivot("labelled", TOKEN_COLUMNS, "class")} tokens, sizes WHERE value IS NOT NULL GROUP BY ALL),
dice AS (SELECT *, (k + 1) / (sum(k) OVER own + count(*) OVER own) AS p FROM counts WINDOW own AS (PARTITION BY class)),
evidence AS (
    SELECT id, class, sum(ln(p)) AS log_likelihood
    FROM {unpivot("scoring", TOKEN_COLUMNS)} JOIN dice USING (feature, value) GROUP BY ALL)
{_PREDICTION_SELECT}"""
