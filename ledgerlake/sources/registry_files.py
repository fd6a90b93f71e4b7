"""Reading the publisher's operator-registry files: whole CSV files held in a table's binary column.

A file is read by one task, in any of the dialects that ledger members may
have, and its columns are found by their headers.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the reader by value: workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_NAME = "/Relatorio_Cadop"
# How the header of each registry field is recognised: as one of these names, or by containing the text.
NAMED = {"reg_id": ("REGISTRO_OPERADORA", "REGISTRO_ANS", "CD_OPERADORA"), "state": ("UF", "SG_UF")}
CONTAINING = {"cnpj": "CNPJ", "legal_name": "RAZAO", "category": "MODALIDADE"}
REQUIRED = ("reg_id", "cnpj", "legal_name")
FIELDS = ("reg_id", "cnpj", "legal_name", "category", "state")

# A file's own row has line_no 0 and says whether the file is usable.
ROWS = "url string, line_no long, usable boolean, " + ", ".join(f"{f} string" for f in FIELDS)
ROWS_ARROW = pa.schema(
    [("url", pa.string()), ("line_no", pa.int64()), ("usable", pa.bool_()), *((f, pa.string()) for f in FIELDS)]
)


def _columns(header: list[str]) -> dict[str, int | None]:
    names = [h.strip().upper() for h in header]
    found = {f: next((i for i, h in enumerate(names) if h in known), None) for f, known in NAMED.items()}
    return found | {f: next((i for i, h in enumerate(names) if part in h), None) for f, part in CONTAINING.items()}
