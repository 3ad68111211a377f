"""DuckDB reference queries for the search log jobs."""

_WITH_TRIALS = """
WITH RECURSIVE trials AS (
    SELECT DISTINCT *, split_part(estimator, '(', 1) AS model,
           len(fold_scores) > 0 AND len([s FOR s IN fold_scores IF isfinite(s)]) = len(fold_scores) AS finished
    FROM tuning_trials)"""

_WITH_ROLES = f"""{_WITH_TRIALS},
entries AS (
    SELECT trial_id, search_id, model, regexp_replace(entry.name, '(?s)^.*?__', '') AS parameter, entry.value
    FROM (SELECT *, unnest(params) AS entry, generate_subscripts(params, 1) AS place FROM trials)
    WHERE entry.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trial_id, parameter ORDER BY place DESC) = 1),
choices AS (
    SELECT trial_id, search_id, model, parameter, coalesce(value, 'None') AS value
    FROM trials JOIN (SELECT DISTINCT search_id, model, parameter FROM entries) USING (search_id, model)
    LEFT JOIN entries USING (trial_id, search_id, model, parameter)),
roles AS (
    SELECT search_id, model, parameter, if(count(*) = 1, 'fixed', 'swept') AS role,
           list(value ORDER BY first_trial) AS tried_values, sum(n)::BIGINT AS n_trials
    FROM (SELECT search_id, model, parameter, value, min(trial_id) AS first_trial, count(*) AS n
          FROM choices GROUP BY ALL)
    GROUP BY search_id, model, parameter)"""

TRIAL_RANKS = f"""{_WITH_TRIALS},
scored AS (
    SELECT trial_id, search_id, model, coalesce(len(fold_scores), 0)::INT AS n_folds,
           list_avg(if(finished, fold_scores, NULL)) AS mean_score,
           list_stddev_pop(if(finished, fold_scores, NULL)) AS std_score,
           if(finished, rank() OVER (PARTITION BY search_id ORDER BY round(mean_score, 9) DESC), NULL)::INT AS rank
    FROM trials)
SELECT *, (trial_id = min(trial_id) FILTER (rank = 1) OVER (PARTITION BY search_id)) IS TRUE AS best FROM scored"""

PARAMETER_ROLES = f"{_WITH_ROLES} FROM roles"

SCORE_MATRIX = f"""{_WITH_ROLES},
swept AS (
    SELECT *, row_number() OVER (own ORDER BY parameter) AS place,
           if(count(*) OVER own <= 2, place,
              row_number() OVER (own ORDER BY len(tried_values) DESC, parameter DESC)) AS axis
    FROM roles WHERE role = 'swept' WINDOW own AS (PARTITION BY search_id, model)),
grid AS (
    SELECT DISTINCT search_id, model, []::STRUCT(name VARCHAR, value VARCHAR, axis BIGINT)[] AS cell FROM trials
    UNION ALL
    SELECT search_id, model, list_append(cell, {{'name': parameter, 'value': unnest(tried_values), 'axis': axis}})
    FROM grid JOIN swept USING (search_id, model) WHERE place = len(cell) + 1),
cells AS (FROM grid QUALIFY len(cell) = max(len(cell)) OVER (PARTITION BY search_id, model)),
settings AS (
    SELECT trial_id, list({{'name': parameter, 'value': value, 'axis': axis}} ORDER BY place) AS cell
    FROM choices JOIN swept USING (search_id, model, parameter) GROUP BY trial_id),
tried AS (
    SELECT search_id, model, coalesce(cell, []) AS cell, trial_id, list_avg(if(finished, fold_scores, NULL)) AS score
    FROM trials LEFT JOIN settings USING (trial_id)
    QUALIFY trial_id = max(trial_id) OVER (PARTITION BY search_id, model, cell))
SELECT search_id, model,
       coalesce(array_to_string([s.name || '=' || s.value FOR s IN cell IF s.axis > 2], ';'), '') AS slice,
       coalesce([s.name FOR s IN cell IF s.axis = 1][1], '') AS x_name,
       coalesce([s.value FOR s IN cell IF s.axis = 1][1], '') AS x_value,
       coalesce([s.name FOR s IN cell IF s.axis = 2][1], '') AS y_name,
       coalesce([s.value FOR s IN cell IF s.axis = 2][1], '') AS y_value,
       trial_id, if(trial_id IS NULL, 0, score) AS score
FROM cells LEFT JOIN tried USING (search_id, model, cell)"""
