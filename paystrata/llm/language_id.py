"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter triple is bound
into one vector by multiplying its letters' vectors, each permuted by its place,
and a text is the sum (bundle) of its triples. A language's prototype is the
bundle of texts in that language; a text gets the language whose prototype is
nearest by cosine. All vectors are centred on the mean prototype first, which
takes out what the languages have in common.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
#: Code points up to this one have a vector each; letters beyond share 4,096 by remainder.
OWN_VECTORS = 1024
UNDETERMINED = "und"


@functools.cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter vectors, permuted for the first, second and third place of a triple."""
    signs = np.random.default_rng(20240229).integers(0, 2, (OWN_VECTORS + 4096, DIMENSIONS), dtype=np.int8) * 2 - 1
    return tuple(np.ascontiguousarray(np.roll(signs, 2 - place, axis=1)) for place in range(3))


@functools.cache
def letter_table() -> np.ndarray:
    """The vector number of each code point; 0 for all that are not letters."""
    return np.array(
        [(c if c < OWN_VECTORS else OWN_VECTORS + c % 4096) if chr(c).isalpha() else 0 for c in range(0x110000)],
        np.int32,
    )


def text_vector(text: str) -> np.ndarray | None:
    """The bundle of a whole text at length 1; None for a text without letters.

    Letters are lower-cased and runs of anything else count as one word border.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = letter_table()[points]
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)] if len(letters) else letters
    if not letters.any():
        return None
    letters = np.concatenate(([0], letters, [0])).astype(np.int64)
    triples, counts = np.unique((letters[:-2] << 26) | (letters[1:-1] << 13) | letters[2:], return_counts=True)
    first, second, third = letter_vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(triples), 4096):
        part = triples[at : at + 4096]
        bound = first[part >> 26] * second[(part >> 13) & 8191] * third[part & 8191]
        total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total / max(1e-9, float(np.linalg.norm(total)))


def learn_prototypes(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 3000
) -> dict[str, np.ndarray]:
    """Prototypes of all languages in ``labelled``.

    About ``texts_per_language`` whole texts of each language are used, chosen by
    a hash of the text; this bound keeps learning short at any size of the
    table. Copies of a text count once. Tasks bundle their texts and only one vector for each task and
    language is added up. Null languages and texts without letters teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL")
    texts = F.count_distinct(F.xxhash64("text")).alias("count")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").agg(texts).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if text and (vector := text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.astype(float).tolist() for v in sums.values()]})

    parts = chosen.mapInPandas(bundle, "lang string, vector array<double>").select("lang", F.posexplode("vector"))
    summed = parts.groupBy("lang", "pos").agg(F.sum("col").alias("value")).groupBy("lang")
    found = summed.agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("v")).collect()
    vectors = {r["lang"]: np.array([x["value"] for x in r["v"]]) for r in sorted(found, key=lambda r: r["lang"])}
    return {lang: v / max(1e-9, float(np.linalg.norm(v))) for lang, v in vectors.items()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the cosine, 0 if negative).

    Null texts, texts without a letter, and every text when there are no
    prototypes get ``und`` with score 0. Input columns of these names are
    replaced. Rows are judged one by one, so repeated rows get equal results.
    """
    names = list(prototypes)
    table = np.array([prototypes[n] for n in names], np.float64).reshape(len(names), DIMENSIONS)
    middle = table.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    table = table - middle
    table /= np.maximum(1e-9, np.linalg.norm(table, axis=1, keepdims=True))

    @F.pandas_udf("lang_pred string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            vector = text_vector(text) if text and names else None
            if vector is None:
                out.append((UNDETERMINED, 0.0))
                continue
            vector = vector - middle
            cosines = table @ vector / max(1e-9, float(np.linalg.norm(vector)))
            best = int(cosines.argmax())
            out.append((names[best], float(min(1.0, max(0.0, cosines[best])))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    found = docs.withColumn("lang_pred", judged(F.col(text_col)))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
