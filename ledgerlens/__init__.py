"""ledgerlens: Spark reports and audits over a distributor's ERP extracts.

The package turns stock, sourcing, sales-order and payables tables into
parameterised DataFrame reports. Every report is a lazy Spark plan built
from built-in functions, so Catalyst prunes columns, pushes filters into the
Parquet scan and picks join strategies at run time.

Layout:

- ``sources``: table schemas, the table catalog, ingestion and extract export.
- ``functions``: shared column expressions (flag tests, text keys, windows).
- ``operators``: reusable table operators (top-n, first match, graph walks).
- ``plans``: the reports, audits and summaries themselves.
- ``streaming``: incremental versions of three usage and payables totals.
"""

from ledgerlens.sources.catalog import Catalog

__all__ = ["Catalog"]
