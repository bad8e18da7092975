"""The top campaigns question in plain SQL, over a view of the attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Confirmed rows per campaign, exact decimal revenue, dense rank with ties.
TOP_CAMPAIGNS_SQL = """
SELECT campaignId, CAST(revenue AS DOUBLE) AS billingSum, rank
FROM (
  SELECT campaignId, revenue,
         CAST(DENSE_RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INT) AS rank
  FROM (
    SELECT campaignId, SUM(CAST(billingCost AS DECIMAL(18, 6))) AS revenue
    FROM {source}
    WHERE isConfirmed
    GROUP BY campaignId
  )
)
WHERE rank <= {k}
ORDER BY billingSum DESC NULLS LAST, campaignId
"""


def top_campaigns_sql(spark: SparkSession, attribution: DataFrame, view: str | None = None,
                      k: int = 10) -> DataFrame:
    """Answer top campaigns by SQL.

    With ``view`` the attribution is registered under that name (and left
    registered) and the statement reads the view by name.  Without it the
    DataFrame is bound to the statement directly and no view is left behind.
    """
    k = int(k)
    if view is not None:
        if not view.isidentifier():
            raise ValueError(f"view name must be an identifier, got {view!r}")
        attribution.createOrReplaceTempView(view)
        return spark.sql(TOP_CAMPAIGNS_SQL.format(source=view, k=k))
    return spark.sql(TOP_CAMPAIGNS_SQL.format(source="{source}", k=k), source=attribution)
