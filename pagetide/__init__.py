"""pagetide: pageview analytics on Spark.

Hourly pageview dump lines are landed (bronze), rolled up into daily English
article totals (silver), turned into growth and trend rankings (gold) and
served to dashboard reports.  Every stage is a DataFrame transformation that
Spark plans, partitions and shuffles; nothing is collected to the driver
except bounded metadata such as a list of calendar days.
"""

__version__ = "0.1.0"
