"""Ad campaign funnel scoring.

Report rows are summed per (campaign_id, campaign_name), so re-sent or
event-level rows are accepted as well. Rates are percentages rounded half up
from the exact ratio; tiers are tested on the unrounded conversion rate by
exact cross-multiplication, so a rate just under 10 that prints as 10.00
stays below the High tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.functions.numeric import ratio_at_least, ratio_at_most, rounded_ratio


def campaign_performance(ad_campaigns: DataFrame, high: int = 10,
                         moderate: tuple[int, int] = (500, 999)) -> DataFrame:
    """Sums, click-through and conversion rates and a performance tier per campaign.

    ``high`` is the minimum conversion percentage of the top tier;
    ``moderate`` is the inclusive band in hundredths of a percent.
    """
    sums = ad_campaigns.groupBy("campaign_id", "campaign_name").agg(
        F.sum("impressions").alias("total_impressions"), F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"))
    conv, clicks = F.col("total_conversions"), F.col("total_clicks")
    status = (F.when(ratio_at_least(conv * 100, clicks, high), "High Performing Campaign")
              .when(ratio_at_least(conv * 10000, clicks, moderate[0])
                    & ratio_at_most(conv * 10000, clicks, moderate[1]),
                    "Moderate Performing Campaign")
              .otherwise("Low Performing Campaign"))
    return (sums.select(
        "campaign_id", "campaign_name", "total_impressions", "total_clicks", "total_conversions",
        rounded_ratio(clicks, F.col("total_impressions"), scale=100).alias("click_through_rate"),
        rounded_ratio(conv, clicks, scale=100).alias("conversion_rate"),
        status.alias("campaign_performance_status"))
        .orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("campaign_id"),
                 F.col("campaign_name")))


# Equivalent SQL (DuckDB), run by the tests: tiers by cross-multiplication on the unrounded rate.
CAMPAIGN_PERFORMANCE_SQL = """
WITH s AS (SELECT campaign_id, campaign_name, CAST(sum(impressions) AS BIGINT) AS total_impressions,
                  CAST(sum(clicks) AS BIGINT) AS total_clicks,
                  CAST(sum(conversions) AS BIGINT) AS total_conversions
           FROM ad_campaigns GROUP BY 1, 2),
r AS (SELECT *, CAST(total_conversions AS HUGEINT) * total_clicks AS cc,
             CAST(total_clicks AS HUGEINT) * total_clicks AS kk FROM s)
SELECT campaign_id, campaign_name, total_impressions, total_clicks, total_conversions,
       CAST(CASE WHEN total_clicks >= 0 AND total_impressions > 0
                 THEN (20000 * CAST(total_clicks AS HUGEINT) + total_impressions) // (2 * total_impressions)
            END AS DOUBLE) / 100 AS click_through_rate,
       CAST(CASE WHEN total_conversions >= 0 AND total_clicks > 0
                 THEN (20000 * CAST(total_conversions AS HUGEINT) + total_clicks) // (2 * total_clicks)
            END AS DOUBLE) / 100 AS conversion_rate,
       CASE WHEN total_clicks <> 0 AND 10 * cc >= kk THEN 'High Performing Campaign'
            WHEN total_clicks <> 0 AND 20 * cc >= kk AND 10000 * cc <= 999 * kk
              THEN 'Moderate Performing Campaign'
            ELSE 'Low Performing Campaign' END AS campaign_performance_status
FROM r ORDER BY conversion_rate DESC NULLS LAST, campaign_id, campaign_name"""
