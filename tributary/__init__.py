"""tributary: year-to-date contribution reporting across an affiliate hierarchy, on Spark.

Operators select valid contributions, credit them to a party, pivot amounts
into source and programme measures, re-attribute transfers, roll totals up a
hierarchy with merger corrections and set them beside trailing membership
sizes.  All business rules are configuration (:mod:`tributary.rules`).
"""

from tributary.rules import DEFAULT_RULES, Period, ReportRules

__all__ = ["DEFAULT_RULES", "Period", "ReportRules"]
