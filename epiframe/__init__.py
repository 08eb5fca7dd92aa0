"""epiframe: weekly public-health data on Spark.

Loads landed weekly case feeds, hospital/ICU feeds and a country sheet into
typed tables (adding only unseen keys), audits their quality, and answers the
ranking, rate, duplicate and report questions asked of them, all with the
DataFrame / Spark SQL / Structured Streaming APIs.
"""

__version__ = "0.1.0"
