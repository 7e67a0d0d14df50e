"""DuckDB SQL reference queries for the training jobs with deterministic results."""

BALANCED_WEIGHTS = """
SELECT customer_id, is_high_risk,
    count(*) OVER () / (count(DISTINCT is_high_risk) OVER ()
        * count(*) OVER (PARTITION BY is_high_risk)) AS class_weight
FROM training_profiles WHERE is_high_risk IN (0, 1)"""
