"""DuckDB spellings of the parsing rules, used to state what queries return as plain SQL.

Tests run these statements over the same Parquet tables and compare them with
the Spark jobs. They are independent formulations of the rules in
:mod:`immostat.functions.parsing`, not an execution path of the library.
"""

from __future__ import annotations


def number(x: str) -> str:
    """Plain-decimal text to DOUBLE, anything else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim({x}) AS DOUBLE) END)"


def postal(x: str) -> str:
    """Text before the first '.', left-padded with zeros to five characters, never cut."""
    head = f"(CASE WHEN {x} IS NULL THEN NULL WHEN strpos({x}, '.') > 0 THEN substr({x}, 1, strpos({x}, '.') - 1) ELSE {x} END)"
    return f"(CASE WHEN length({head}) < 5 THEN lpad({head}, 5, '0') ELSE {head} END)"


def district(code: str) -> str:
    """District number of a normalised code inside 75001-75020, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({code}, '[0-9]{{5}}') AND CAST({code} AS INTEGER) BETWEEN 75001 AND 75020 "
        f"THEN CAST({code} AS INTEGER) - 75000 END)"
    )


def iso_date(x: str) -> str:
    """Valid yyyy-MM-dd text to DATE, anything else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"


def money(x: str, precision: int = 10, scale: int = 2) -> str:
    """Round a DOUBLE half away from zero through its shortest decimal text; NULL where the type cannot hold it."""
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({precision},{scale}))"


def median_money(x: str, precision: int = 10, scale: int = 2) -> str:
    """Median of a DOUBLE, its two middle values averaged as decimals, rounded half away from zero; NULL if too large."""
    return f"TRY_CAST(median(CAST(CAST({x} AS VARCHAR) AS DECIMAL(34,16))) AS DECIMAL({precision},{scale}))"


def cleaned_sales_cte() -> str:
    """`clean` CTE: kept Paris apartment sales with parsed measures."""
    cp = postal("code_postal")
    return f"""clean AS (
  SELECT id_mutation, code_postal, arrondissement, date_mutation, nom_commune,
         valeur_fonciere, surface_reelle_bati, valeur_fonciere / surface_reelle_bati AS prix_m2,
         nature_mutation, type_local, nombre_pieces_principales
  FROM (
    SELECT id_mutation, {cp} AS code_postal, {district(cp)} AS arrondissement,
           {iso_date('date_mutation')} AS date_mutation, nom_commune,
           {number('valeur_fonciere')} AS valeur_fonciere, {number('surface_reelle_bati')} AS surface_reelle_bati,
           nature_mutation, type_local, nombre_pieces_principales
    FROM mutations
    WHERE type_local = 'Appartement' AND nature_mutation = 'Vente' AND starts_with({cp}, '75')
  ) s
  WHERE arrondissement IS NOT NULL AND surface_reelle_bati BETWEEN 9 AND 500 AND valeur_fonciere > 10000
)"""
