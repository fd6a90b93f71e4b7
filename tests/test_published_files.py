"""Jobs over the publisher's files: landing pending quarters and refreshing the registry."""

import datetime as dt
import io
import zipfile

import pytest

from ledgerlake.plans import refresh

BASE = "https://host.example/contabil/"
FILES = "url string, status int, content binary"
REGISTRY = "row_no long, reg_id string, cnpj string, legal_name string, category string, state string"


def _zip(name, data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, data)
    return buf.getvalue()


# Made-up listings, archives and registry files; one archive is deliberately cut short.
GOOD = _zip("a.csv", b"REG_ANS;CD_CONTA;VALOR\n100001;41;1,00\n\n100002;42;2,00\n")
LISTINGS = [
    (BASE, '<a href="2025/">2025/</a>'),
    (BASE + "2025/", "".join(f'<a href="{q}T2025.zip">{q}</a>' for q in (1, 2, 3, 4))),
]
ANSWERS = {1: (200, GOOD), 2: (200, GOOD[:50]), 3: (503, b"busy"), 4: (200, GOOD)}


def _write(df, root, name):
    df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


HEADER = "Registro_Operadora ;CNPJ;Razao_Social;Modalidade;UF\n"
FIRST = HEADER + "1.0;11;ALFA;M;SP\n2;22;BETA;;RJ\n\n1;99;LATER;M;SP\n3;33;too;many;SP;fields\n"
SECOND = HEADER + "4;44; GAMA ;M;\n2;0;LATER;M;SP\n"


def test_full_refresh_serves_new_quarters_under_the_new_registry(spark, scratch_dir):
    now = dt.datetime(2026, 1, 1)
    _write(spark.createDataFrame([(*p, now) for p in LISTINGS], "page_url string, html string, fetched_at timestamp"), scratch_dir, "listing_pages")
    landed = [("x/4T2025.zip", "4T2025", now, GOOD)]
    _write(spark.createDataFrame(landed, "archive_path string, period string, landed_at timestamp, content binary"), scratch_dir, "landed_archives")
    line = ("3T2025/a.csv", "3T2025", 1, "100001", "41", "5,00", now)
    kind = "source_file string, folder string, line_no long, reg_id string, account string, amount_text string, landed_at timestamp"
    _write(spark.createDataFrame([line], kind), scratch_dir, "ledger_lines")
    _write(spark.createDataFrame([(1, "100001", "11222333000181", "OLD NAME", "M", "SP")], REGISTRY), scratch_dir, "operator_registry")

    def run(registry_status):
        edition = (HEADER + "100001;11222333000181;NEW NAME;M;SP\n").encode()
        files = [(f"{BASE}2025/{q}T2025.zip", *a) for q, a in ANSWERS.items()] + [("h/Relatorio_Cadop.csv", registry_status, edition)]
        _write(spark.createDataFrame(files, FILES), scratch_dir, "published_files")
        served = refresh.full_refresh(spark, scratch_dir, out_dir=f"{scratch_dir}/refresh")
        return sorted((r["quarter"], r["total"], r["legal_name"], r["source_file"]) for r in served.collect())

    files = {"1T": (1, f"{BASE}2025/1T2025.zip!a.csv"), "3T": (5, "3T2025/a.csv"), "4T": (1, "x/4T2025.zip!a.csv")}
    rows = lambda name: [(q, total, name, file) for q, (total, file) in files.items()]
    assert run(404) == rows("OLD NAME")
    assert run(200) == rows("NEW NAME")
    assert run(503) == rows("NEW NAME")
