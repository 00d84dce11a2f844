"""harborline: Spark-native cleaning, validation and analytics for auto-insurance feeds.

Raw CSV/JSON feeds land as files, are loaded into raw (bronze) tables, cleaned and
validated into silver tables with quarantine and issue logs, modelled into gold
dimensions and facts, then scored, summarised, explained and searched.

Everything is a DataFrame-to-DataFrame function, so the same code runs on a laptop
and on a cluster; Catalyst plans the work and rows never pass through the driver.
"""

__version__ = "0.1.0"
