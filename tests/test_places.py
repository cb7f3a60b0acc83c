"""Place names: every accented Latin letter gives its base letter."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from feira.functions.text import normalize_city


def normalized(spark, names):
    df = spark.createDataFrame(list(enumerate(names)), "i int, name string")
    return [r.city for r in df.select("i", normalize_city(F.col("name")).alias("city")).orderBy("i").collect()]


def test_hand_made_names(spark):
    names = ["Jaú", "NITERÓI", "BRASÍLIA", "IÇARA", " São João\t", "Târgu Mureș", "Łódź", "São", "Diyarbakır", None]
    assert normalized(spark, names) == [
        "jau", "niteroi", "brasilia", "icara", "sao joao", "targu mures", "lodz", "sao", "diyarbakir", None
    ]


def test_every_accented_latin_letter(spark):
    letters = [chr(c) for c in range(0x80, 0x2000) if unicodedata.name(chr(c), "").startswith("LATIN ") and " WITH " in unicodedata.name(chr(c))]
    decomposed = [c for c in letters if unicodedata.normalize("NFD", c)[0].isascii()]
    expected = [unicodedata.normalize("NFD", c)[0].lower() for c in decomposed]
    assert len(decomposed) > 400 and normalized(spark, decomposed) == expected
    assert normalized(spark, expected) == expected


def test_marks_that_hide_blanks(spark):
    names = ["Sao \u0301", " \u0301 Sao\u0303 \u0302"]
    once = normalized(spark, names)
    assert once == ["sao", "sao"] == normalized(spark, once)
