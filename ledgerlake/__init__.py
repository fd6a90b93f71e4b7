"""Quarterly expense analytics for health-plan operators, built on Spark.

The package ingests the quarterly accounting ledgers that health-plan operators
file with their regulator, cleans Brazilian-format amounts and identifiers,
validates company tax ids (CNPJ), enriches the ledger totals with the operator
registry and publishes a serving table, CSV/ZIP exports and a star schema.
On the serving table it answers search, detail, history, ranking, growth,
regional and above-market questions.

Layout:

* ``functions``  column expressions (money parsing, id cleaning, CNPJ check
  digits, period labels, display formatting, search patterns)
* ``operators``  DataFrame-to-DataFrame jobs (ledger totals, registry,
  enrichment, reports, search, warehouse)
* ``sources``    archive expansion, CSV dialect detection, listing pages
* ``sinks``      CSV and ZIP exports, published (versioned) tables
* ``streaming``  Structured Streaming versions of the ingestion jobs
* ``plans``      runnable jobs that read a folder of input tables
"""

__version__ = "0.1.0"
