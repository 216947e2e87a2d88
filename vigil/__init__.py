"""Set-based analytics for a multi-tenant security-awareness training platform.

Organizations assign training modules to their people; people record progress,
take quizzes, earn certificates and receive mock phishing campaigns. This
package computes tenant and platform reports, campaign funnels, quiz grades,
certificates and per-person risk scores, and applies validated bulk changes to
the platform's tables, for every tenant at once, as Spark DataFrame jobs.

Layout:

* ``vigil.sources``   typed table loading, snapshot versions on storage
* ``vigil.functions`` column expressions (rounding, lenient parsing, text rules)
* ``vigil.operators`` DataFrame -> DataFrame building blocks
* ``vigil.plans``     jobs over a table folder: ``job(spark, path) -> DataFrame``
* ``vigil.streaming`` Structured Streaming versions of the continuous feeds
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
