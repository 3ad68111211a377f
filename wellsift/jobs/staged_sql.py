"""DuckDB reference query for the full categorical cleaning pipeline."""

from wellsift.jobs.common_sql import WITH_TABLES
from wellsift.jobs.filling_sql import fill_with_modes, fill_names
from wellsift.jobs.tidying_sql import (
    group_rare_values_sql,
    recode_categories_sql,
    free_text_keys_sql,
)
from wellsift.waterpoints import CATEGORIES

CLEANED_CATEGORIES = f"""{WITH_TABLES},
tidy AS MATERIALIZED {free_text_keys_sql(recode_categories_sql("stacked"))},
subvillages AS (
    SELECT DISTINCT if(count(*) >= 25, subvillage, 'Rare') FROM tidy
    WHERE dataset = 'train' AND subvillage IS NOT NULL GROUP BY subvillage)
SELECT * REPLACE (if((SELECT count(*) FROM subvillages) = 1, NULL, subvillage) AS subvillage)
FROM {fill_with_modes(fill_names(group_rare_values_sql("tidy")), CATEGORIES)}"""
