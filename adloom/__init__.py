"""adloom: hourly mobile-ad analytics on Spark DataFrames.

Raw gateway, SDK, latency, server and install-callback feeds are parsed into
typed DataFrames, enriched with IP country and product, aggregated per report
key and merged into one hourly report.  Audience profiles, data-quality
monitors, campaign roll-ups, sinks and streaming variants are built from the
same operators.  Every operator takes and returns DataFrames and leaves
physical planning to Catalyst.
"""

KEY = ("event_hour", "app_product", "sdk_version", "oid", "country")

__all__ = ["KEY"]
