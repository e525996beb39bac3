"""Retention uplift analytics on Spark.

Turns member app, web and claims logs into member features, estimates each
member's effect of outreach with cross-fitted uplift models, evaluates targeting
policies with inverse-propensity-weighted Qini curves, sizes a campaign and writes
a ranked target list. Everything is a DataFrame job; only small, bounded results
(model coefficients, curve points, vocabularies) ever reach the Spark driver.
"""

__all__ = ["config"]
