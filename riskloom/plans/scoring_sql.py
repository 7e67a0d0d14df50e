"""DuckDB reference queries for the scoring jobs."""

from riskloom.plans.customers_sql import build_profiles_query
from riskloom.plans.inputs_sql import PAYMENTS, SERVED_PROBABILITY, expand_template
from riskloom.schema import CATEGORY_FEATURES, MODEL_FEATURES, PROFILE_CATEGORIES

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so check for them explicitly
# after stripping the contents of the payload's string literals.
_IS_OBJECT = r"""coalesce(try(json_type(payload)) = 'OBJECT' AND NOT regexp_matches(
    regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'), FALSE)"""
_FIELD_TEXT_TEMPLATE = "texts[-list_position(list_reverse(names), '@')]"
_PARSE_NUMBER_TEMPLATE = rf"""CASE WHEN regexp_full_match({_FIELD_TEXT_TEMPLATE}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
    AND isfinite(try_cast({_FIELD_TEXT_TEMPLATE} AS DOUBLE))
    AND ('@' LIKE 'amount%' OR try_cast({_FIELD_TEXT_TEMPLATE} AS DOUBLE) % 1 = 0)
    THEN try_cast({_FIELD_TEXT_TEMPLATE} AS DOUBLE) END AS @"""
_MISSING_FIELDS = expand_template(
    f"if({_FIELD_TEXT_TEMPLATE} IS NULL, '@', NULL)", sorted(MODEL_FEATURES)
)
_INVALID_FIELDS = expand_template(
    f"if({_FIELD_TEXT_TEMPLATE} IS NOT NULL AND @ IS NULL, '@', NULL)",
    sorted(MODEL_FEATURES),
)

_VALIDATED_REQUESTS = f"""(
    SELECT *, if(is_object, concat_ws(',', {_MISSING_FIELDS}), NULL) AS missing_fields,
        if(is_object, concat_ws(',', {_INVALID_FIELDS}), NULL) AS invalid_fields,
        CASE WHEN NOT is_object THEN 'malformed'
            WHEN missing_fields || invalid_fields = '' THEN 'valid' ELSE 'invalid' END AS verdict
    FROM (
        SELECT *, {expand_template(_PARSE_NUMBER_TEMPLATE, MODEL_FEATURES)} FROM (
            SELECT request_id, received_at, {_IS_OBJECT} AS is_object,
                json_keys(if(is_object, payload, NULL)) AS names,
                json_extract_string(if(is_object, payload, NULL), '$.*') AS texts
            FROM score_requests)))"""

RESPONSES = f"""(
    SELECT *, (risk_probability > 0.5)::INT AS risk_label FROM (
        SELECT request_id, received_at, verdict = 'valid' AS accepted,
            if(accepted, {SERVED_PROBABILITY}, NULL) AS risk_probability
        FROM {_VALIDATED_REQUESTS}))"""

REQUEST_VALIDATION_RESULTS = f"""
SELECT request_id, verdict, missing_fields, invalid_fields FROM {_VALIDATED_REQUESTS}"""

REQUEST_SCORES = f"SELECT * EXCLUDE (accepted) FROM {RESPONSES} WHERE accepted"

_CATEGORY_CODE_TEMPLATE = """coalesce((SELECT category_code FROM category_codes
    WHERE source_column = '@' AND category = most_common_@), 0) AS most_common_@"""
CUSTOMER_SCORES = f"""
SELECT *, (risk_probability > 0.5)::INT AS risk_label FROM (
    SELECT customer_id, {", ".join(CATEGORY_FEATURES)}, {SERVED_PROBABILITY} AS risk_probability
    FROM (
        SELECT * REPLACE ({expand_template(_CATEGORY_CODE_TEMPLATE, PROFILE_CATEGORIES)})
        FROM ({build_profiles_query(PAYMENTS, money=str)})))"""
