"""Schemas of the film lake's files and tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Columns of the film CSV dump, in file order (the title column keeps the
# source's own spelling).
FILM_CSV_COLUMNS = [
    "id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero", "notaMedia",
    "numeroVotos", "generoArtista", "personagem", "nomeArtista", "anoNascimento", "anoFalecimento",
    "profissao", "titulosMaisConhecidos",
]

# The series dump also says when a series ended.
SERIES_CSV_COLUMNS = [*FILM_CSV_COLUMNS[:4], "anoTermino", *FILM_CSV_COLUMNS[4:]]

# One film record of the API files.
MOVIE = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("overview", StringType()),
        StructField("release_date", StringType()),
        StructField("popularity", DoubleType()),
        StructField("vote_average", DoubleType()),
        StructField("vote_count", LongType()),
        StructField("id_collection", LongType()),
        StructField("collection", StringType()),
        StructField("id_genres", ArrayType(LongType())),
        StructField("genres", ArrayType(StringType())),
        StructField("keywords", ArrayType(StringType())),
    ]
)

MOVIE_FIELDS = [f.name for f in MOVIE.fields]

# The trusted API table: the film fields plus lineage; ano, mes and dia are
# the zero-padded folder texts and partition the table.
TRUSTED_MOVIE = StructType(
    MOVIE.fields
    + [
        StructField("file_path", StringType()),
        StructField("ano", StringType()),
        StructField("mes", StringType()),
        StructField("dia", StringType()),
    ]
)

TRUSTED_MOVIE_COLUMNS = [f.name for f in TRUSTED_MOVIE.fields]

# Genre ids kept by the lake and their names.
CRIME, WAR = 80, 10752
GENRE_NAMES = {CRIME: "Crime", WAR: "War"}
