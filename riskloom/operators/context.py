"""Contextual payment features: calendar features and category frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.encoding import (
    FeatureEncoder,
    calendar_numbers,
    fit_numeric_rules,
)
from riskloom.operators.joins import join_summary
from riskloom.sources.workspace import settle

# Maps each relative frequency feature to its grouping columns.
SHARES = {
    "provider_share": ["provider_id"],
    "category_share": ["product_category"],
    "channel_share": ["channel_id"],
    "provider_category_share": ["provider_id", "product_category"],
}


def with_context_features(
    payments: DataFrame, encoder: FeatureEncoder
) -> tuple[DataFrame, list[str]]:
    """Add standardized calendar features and category frequencies.

    Returns the DataFrame and the new feature names. Null categories are first imputed with the
    encoder's modes. Calendar features are skipped if the timestamp column is missing.
    """
    # Only an all-null column has no mode, so the empty string cannot collide with a real category.
    imputed = {
        r.column: F.coalesce(r.column, F.lit(r.mode or "")) for r in encoder.categories
    }
    calendar = calendar_numbers(payments)
    df = payments.withColumns(imputed | calendar)
    rules = fit_numeric_rules(df, list(calendar)) if calendar else []
    z_scores = {f"{rule.column}_z": rule.z_score() for rule in rules}
    counts = settle(df.groupBy(*imputed).count())
    [total] = counts.agg(F.sum("count")).first()
    for name, columns in SHARES.items():
        shares = counts.groupBy(columns).agg(
            (F.sum("count") / F.lit(total)).alias(name)
        )
        df = join_summary(df, shares, columns)
    return df.withColumns(z_scores), [*z_scores, *SHARES]
