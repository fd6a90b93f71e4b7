"""Registry entries whose names suggest one company under different tax ids.

Names are compared by their groups of three letters. If two names share enough of
them, they also share one of their rarest: of n groups, only the
``n - ceil(share * n) + 1`` rarest need to be looked at. So names meet over groups
that few others have, never over common words such as "SAUDE". Where a registry
repeats its words so often that even a rare group brings thousands of names
together, these meet over a second group, the rarest among themselves. Of every two
names that meet, a bit pattern of their groups tells most of the different ones
apart, and the rest are checked on all groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import join_checked
from ledgerlake.operators.registry import REGISTRY_CTE

# Accented capitals of Portuguese names and the letters they are compared as.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"
# Least share of letter groups, in per cent, that two names have in common.
SIMILARITY = 80
# Names that may meet over one letter group, and how many groups are tried to tell more of them apart.
MEETING = 10_000
MOST_GROUPS = 3
# Stands for the end of a name; greater than any letter group.
END = 2**31 - 1


def _letter_groups(name: str) -> Column:
    """The distinct groups of three characters, seven bits each, of a name of plain capitals, digits and spaces."""
    at = lambda place: f"ascii(substring(concat(' ', {name}, ' '), {place}, 1))"
    return F.expr(f"array_distinct(transform(sequence(1, length({name})), i -> {at('i')} * 16384 + {at('i + 1')} * 128 + {at('i + 2')}))")


def company_names(reg_table: DataFrame) -> DataFrame:
    """One row per name, whatever its accents, case and punctuation, with the companies that bear it.

    The first eight digits of a tax id are the company, the rest is the branch. Entries
    without a name or without a tax id of 14 digits take no part.
    """
    name = F.trim(F.regexp_replace(F.translate(F.upper("legal_name"), ACCENTED, PLAIN), "[^A-Z0-9]+", " "))
    entry = F.struct(F.substring("cnpj_digits", 1, 8).alias("company"), "reg_id")
    entries = reg_table.where("length(cnpj_digits) = 14").select(name.alias("name"), entry.alias("entry")).where("name != ''")
    return entries.groupBy("name").agg(
        F.countDistinct("entry.company").alias("companies"), F.min("entry").alias("first"), F.max("entry").alias("last")
    )


def _meetings(profiles: DataFrame, similarity: int, most: int) -> DataFrame:
    """Places (``block``) and the names that meet there; every two similar names meet at least once.

    A name goes to the places of its rarest groups. At a place that more than ``most``
    names may reach, each is sent on by the groups that it has left, ranked by how many
    of the names there have them. ``spare`` is the number of groups left that a similar
    name may lack.
    """
    spare = F.col("size") - F.ceil(F.col("size") * similarity / 100).cast("int")
    here = profiles.select(F.array().cast("array<int>").alias("block"), "name", spare.alias("spare"), F.concat("letters", F.array(F.lit(END))).alias("left"))
    meetings = []
    for _ in range(MOST_GROUPS):
        single = here.select("block", "name", "spare", F.explode("left").alias("letters"))
        frequency = single.groupBy("block", "letters").agg(F.count("*").alias("n"))
        ranked = join_checked(single, frequency, ["block", "letters"], "inner").groupBy("block", "name", "spare").agg(
            F.sort_array(F.collect_list(F.struct("n", "letters"))).alias("ranked")
        )
        sent = ranked.select("*", F.posexplode(F.slice("ranked", F.lit(1), F.col("spare") + 1)).alias("place", "by")).where("by.n > 1").select(
            F.concat("block", F.array("by.letters")).alias("block"), "name", (F.col("spare") - F.col("place")).alias("spare"),
            F.slice(F.col("ranked.letters"), F.col("place") + 2, F.size("ranked")).alias("left"), "by.n",
        ).checkpoint()
        crowded = (F.col("n") > most) & (F.size("left") > 0)
        meetings.append(sent.where(~crowded))
        here = sent.where(crowded)
        if here.isEmpty():
            break
    else:
        meetings.append(here)
    return reduce(DataFrame.union, meetings).select("block", "name")


def similar_names(names: DataFrame, similarity: int = SIMILARITY, most: int = MEETING) -> DataFrame:
    """Pairs of different names (name < other_name) that share at least ``similarity`` per cent of their letter groups.

    Names are those of ``company_names``, in plain capitals. About ``most``
    names are compared with each other in one place.
    """
    pattern = "aggregate(letters, 0L, (bits, x) -> bits ^ shiftleft(1L, pmod(hash(x), 64)))"
    letters = names.select("name", _letter_groups("name").alias("letters")).checkpoint()
    profiles = letters.selectExpr("*", "size(letters) AS size", f"{pattern} AS pattern").checkpoint()
    sides = join_checked(_meetings(profiles, similarity, most), profiles.drop("letters"), "name", "inner")
    others = sides.select("block", *(F.col(c).alias(f"other_{c}") for c in ("name", "size", "pattern")))
    alike_in_size = f"100 * least(size, other_size) >= {similarity} * greatest(size, other_size)"
    # Each bit that differs takes a group that only one of the names has.
    apart = "bit_count(pattern ^ other_pattern)"
    alike_in_pattern = f"100 * (size + other_size - {apart}) >= {similarity} * (size + other_size + {apart})"
    met = sides.join(others, "block").where("name < other_name").where(alike_in_size).where(alike_in_pattern)
    # Checked once for each pair, after the join: in its inner loop, even pairs told apart by their patterns would be slow.
    pairs = met.groupBy("name", "other_name").agg(F.max("size").alias("size"), F.max("other_size").alias("other_size"))
    letters = profiles.select("name", "letters")
    other_letters = profiles.select(F.col("name").alias("other_name"), F.col("letters").alias("other_letters"))
    shared = F.size(F.array_intersect("letters", "other_letters"))
    share = F.floor(100 * shared / (F.col("size") + F.col("other_size") - shared)).cast("int")
    checked = join_checked(join_checked(pairs, letters, "name", "inner"), other_letters, "other_name", "inner")
    return checked.select("name", "other_name", share.alias("similarity")).where(F.col("similarity") >= similarity)


def similar_companies(names: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Names borne by several companies, and pairs of similar names of different companies.

    ``names`` comes from ``company_names``. Each side shows one registration and the
    number of companies with that name; a name on both sides is one that several
    companies bear. Pairs are formed between names, so a name that thousands of entries
    repeat adds one row, not a row for each two of them.
    """
    same = names.where("companies > 1").select(
        "name", F.col("first.reg_id").alias("reg_id"), "companies", F.col("name").alias("other_name"),
        F.col("last.reg_id").alias("other_reg_id"), F.col("companies").alias("other_companies"), F.lit(100).alias("similarity"),
    )
    left = names.select("name", "companies", "first")
    right = names.select(F.col("name").alias("other_name"), F.col("companies").alias("other_companies"), F.col("first").alias("other"))
    pairs = join_checked(join_checked(similar_names(names, similarity), left, "name", "inner"), right, "other_name", "inner")
    different = pairs.where("companies > 1 or other_companies > 1 or first.company != other.company")
    return same.union(
        different.select(
            "name", "first.reg_id", "companies", "other_name", F.col("other.reg_id").alias("other_reg_id"), "other_companies", "similarity"
        )
    )


# Reference SQL (DuckDB) over a view named operator_registry: every two names are compared.

SIMILAR_COMPANIES_SQL = f"""
WITH {REGISTRY_CTE},
entries AS (
  SELECT trim(regexp_replace(translate(upper(legal_name), '{ACCENTED}', '{PLAIN}'), '[^A-Z0-9]+', ' ', 'g')) AS name,
         left(cnpj_digits, 8) AS company, reg_id
  FROM registry WHERE length(cnpj_digits) = 14
),
names AS (
  SELECT name, count(DISTINCT company) AS companies, min((company, reg_id)) AS first, max((company, reg_id)) AS last,
         list_distinct(list_transform(range(1, length(name) + 1), lambda i: substr(' ' || name || ' ', i, 3))) AS letters
  FROM entries WHERE name <> '' GROUP BY name
),
pairs AS (
  SELECT a.*, b.name AS other_name, b.companies AS other_companies, b.first AS other,
         len(list_intersect(a.letters, b.letters)) AS shared, len(a.letters) + len(b.letters) AS both_sizes
  FROM names a JOIN names b ON a.name < b.name
)
SELECT name, first[2], companies, name, last[2], companies, 100 FROM names WHERE companies > 1
UNION ALL
SELECT name, first[2], companies, other_name, other[2], other_companies, 100 * shared // (both_sizes - shared)
FROM pairs
WHERE 100 * shared >= {SIMILARITY} * (both_sizes - shared) AND (companies > 1 OR other_companies > 1 OR first[1] <> other[1])
"""
