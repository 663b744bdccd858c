"""Schemas of the raw inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a raw national sale line, all delivered as text.
MUTATION_COLUMNS = [
    "id_mutation",
    "date_mutation",
    "numero_disposition",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_numero",
    "adresse_suffixe",
    "adresse_nom_voie",
    "adresse_code_voie",
    "code_postal",
    "code_commune",
    "nom_commune",
    "code_departement",
    "id_parcelle",
    "lot1_numero",
    "lot1_surface_carrez",
    "nombre_lots",
    "code_type_local",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "nature_culture",
    "surface_terrain",
    "longitude",
    "latitude",
]

MUTATION_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in MUTATION_COLUMNS])

# The eight text fields the jobs keep from a delivered CSV file.
SALE_FIELDS = [
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_postal",
    "nom_commune",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
]

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("delivered_at", T.TimestampNTZType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

MONEY = T.DecimalType(10, 2)
PRICE = T.DecimalType(15, 2)
PERCENT = T.DecimalType(18, 2)

DISTRICT_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("code_postal", T.StringType(), False),
        T.StructField("arrondissement", T.IntegerType(), False),
        T.StructField("annee", T.IntegerType(), False),
        T.StructField("mois", T.IntegerType(), False),
        T.StructField("prix_m2_moyen", MONEY, True),
        T.StructField("prix_m2_median", MONEY, True),
        T.StructField("prix_m2_min", MONEY, True),
        T.StructField("prix_m2_max", MONEY, True),
        T.StructField("nb_transactions", T.LongType(), True),
        T.StructField("surface_moyenne", MONEY, True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)
DISTRICT_KEYS = ["code_postal", "annee", "mois"]
DISTRICT_MEASURES = [
    "prix_m2_moyen",
    "prix_m2_median",
    "prix_m2_min",
    "prix_m2_max",
    "nb_transactions",
    "surface_moyenne",
]

QUALITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("date_run", T.TimestampNTZType(), False),
        T.StructField("nb_total", T.LongType(), False),
        T.StructField("nb_valides", T.LongType(), False),
        T.StructField("taux_validite", T.DoubleType(), False),
        T.StructField("nb_prix_aberrant", T.LongType(), False),
        T.StructField("nb_surface_aberrante", T.LongType(), True),
        T.StructField("nb_doublons", T.LongType(), False),
    ]
)

TREND_SCHEMA = T.StructType(
    [
        T.StructField("arrondissement", T.IntegerType(), False),
        T.StructField("prix_courant", MONEY, True),
        T.StructField("prix_precedent", MONEY, True),
        T.StructField("variation_pct", PERCENT, True),
        T.StructField("annee", T.IntegerType(), False),
        T.StructField("mois", T.IntegerType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

CLEANED_TABLE_COLUMNS = [
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_postal",
    "nom_commune",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "annee",
]

EVOLUTION_COLUMNS = [
    "code_postal",
    "nom_commune",
    "annee",
    "mois",
    "nb_transactions",
    "prix_moyen_m2",
    "prix_median_m2",
]
