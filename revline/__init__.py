"""revline: a revenue-analytics warehouse built from Spark DataFrame operators.

Raw CRM, call-recorder, marketing and product-telemetry exports are cleaned
(``operators.staging``), rolled up into account, rep, deal, call, funnel and
usage marts (``operators.marts``), checked (``operators.quality``) and
queried by dashboard reports (``operators.deal_reports``,
``operators.funnel_reports``, ``operators.usage_reports``).  Free-text inputs
are resolved to accounts in bulk (``operators.resolve``), each account's
context is assembled (``operators.context``) and rule-based outreach emails
are drafted (``operators.outreach``).  ``plans`` composes the daily refresh
and ``jobs`` exposes every query as a function of ``(spark, source_dir)``.
"""

from revline.settings import DEFAULT_AS_OF, DEFAULT_ROSTER

__all__ = ["DEFAULT_AS_OF", "DEFAULT_ROSTER"]
