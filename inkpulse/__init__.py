"""inkpulse: email and content targeting analytics on Spark.

From an article catalogue and an impression log, inkpulse works out which
stories to send to which readers at which hour, applies diversity rules and
frequency caps, explains each pick, and measures the results with ranking
metrics, A/B tests, off-policy estimators, uplift curves and bandit reports.

Every operator takes and returns Spark DataFrames (or streams). Nothing that
grows with readers, articles or events is collected to the Spark driver.
"""

__version__ = "0.1.0"
