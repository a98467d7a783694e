"""Question text: embedding, topic categorisation, cleaning and clustering.

Only distinct texts reach Python workers, in Arrow batches; similarities,
labels and cluster assignment run as JVM expressions or MLlib jobs.

The encoder is any callable mapping a pandas Series of texts to a 2-D float
array, and is loaded once per task. The jobs use ``WordPieceEncoder`` with the
pretrained vectors of the ``encoder_tokens`` table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.vectors import cosine_similarity
from ..session import shared_dir
from ..sources.raw import RawTables

# Topic categories and phrases typical of each; a category's prototype is the
# embedding of its phrases joined by single spaces.
CATEGORY_SEEDS: dict[str, list[str]] = {
    "외모": ["얼굴이 눈에 띄는 학생", "옷을 멋지게 입는 학생", "머리 모양이 세련된 학생"],
    "성격": ["마음이 따뜻하고 친절한 학생", "유머가 많고 밝은 학생", "책임감이 강하고 믿음직한 학생"],
    "능력": ["시험 성적이 뛰어난 학생", "발표와 토론에 강한 학생", "운동 실력이 대단한 학생"],
    "연애": ["고백을 자주 받을 것 같은 학생", "데이트가 설렐 것 같은 학생", "애인에게 자상할 것 같은 학생"],
    "취미": ["게임에 푹 빠진 학생", "그림 그리기를 즐기는 학생", "주말마다 영화를 보는 학생"],
}
OTHER_CATEGORY = "기타"  # 'other': best similarity strictly below the threshold
SIMILARITY_THRESHOLD = 0.35

Encoder = Callable[[pd.Series], np.ndarray]


# An encoder's vocabulary goes to every task, so it must be a vocabulary: at most
# 128 MB of vectors of 64 numbers.
MOST_TOKENS = 500_000


class WordPieceEncoder:
    """Sentence vectors from pretrained vectors of words and word pieces.

    Every word is cut from its start into the longest pieces that are known;
    letters in no known piece are skipped. The vector of a text is the sum over
    its pieces, scaled to length 1, so that words with a meaning of their own,
    whose vectors are long, outweigh particles and fragments. A text without any
    known piece gets the zero vector.
    """

    def __init__(self, vectors: dict[str, np.ndarray]):
        if not vectors:
            raise ValueError("the encoder has no tokens")
        self.places = {token: k for k, token in enumerate(vectors)}
        self.vectors = np.stack(list(vectors.values())).astype(np.float64)
        self.longest = max(map(len, vectors))

    @classmethod
    def from_tokens(cls, tokens: DataFrame) -> WordPieceEncoder:
        """The encoder of a table with ``token`` and ``vector``."""
        rows = tokens.select("token", "vector").orderBy("token").limit(MOST_TOKENS + 1).collect()
        if len(rows) > MOST_TOKENS:
            raise ValueError(f"an encoder has at most {MOST_TOKENS} tokens")
        return cls({r.token: np.array(r.vector) for r in rows})

    def pieces(self, text: str) -> list[int]:
        """Places of the known pieces of a text, in order."""
        found = []
        for word in text.split():
            at = 0
            while at < len(word):
                ends = range(min(len(word), at + self.longest), at, -1)
                end = next((e for e in ends if word[at:e] in self.places), None)
                if end is not None:
                    found.append(self.places[word[at:end]])
                at = end or at + 1
        return found

    def __call__(self, texts: pd.Series) -> np.ndarray:
        out = np.zeros((len(texts), self.vectors.shape[1]), np.float32)
        for k, text in enumerate(texts.fillna("")):
            total = self.vectors[self.pieces(text)].sum(axis=0)
            length = np.linalg.norm(total)
            if length > 0:
                out[k] = total / length
        return out


def embed_texts(df: DataFrame, col: str, encoder: Encoder, out: str = "embedding") -> DataFrame:
    """Embed each distinct non-null value of ``col`` once.

    Returns (``col``, ``out``) with ``out`` as ``array<float>``. The distinct
    runs before any Python, so repeated texts are encoded once.
    """
    @pandas_udf("array<float>")
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            vectors = encoder(texts)
            yield pd.Series([v.astype(np.float32) for v in vectors], index=texts.index)

    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return distinct.select(col, _encode(F.col(col)).alias(out))


def prototype_vectors(encoder: Encoder, seeds: dict[str, list[str]] = CATEGORY_SEEDS) -> dict[str, list[float]]:
    """One prototype per category: the embedding of its joined seed phrases.

    Five short texts, encoded on the driver; the result is a handful of
    literal vectors, independent of the data size.
    """
    texts = pd.Series([" ".join(phrases) for phrases in seeds.values()])
    vectors = encoder(texts)
    return {name: [float(x) for x in vec] for name, vec in zip(seeds, vectors)}


def categorize(vectors: DataFrame, prototypes: dict[str, list[float]], text_col: str = "question",
               vec_col: str = "embedding", threshold: float = SIMILARITY_THRESHOLD,
               other: str = OTHER_CATEGORY) -> DataFrame:
    """Label each vector with its most similar prototype, or ``other``.

    The first maximum in prototype order wins ties; a best similarity strictly
    below ``threshold`` gives ``other``. Returns the text, ``category_nlp``,
    ``max_similarity`` and one ``sim_<name>`` column per prototype.
    """
    names = list(prototypes)
    sims = {f"sim_{n}": cosine_similarity(F.col(vec_col), F.array(*[F.lit(x) for x in prototypes[n]]))
            for n in names}
    scored = vectors.withColumns(sims).withColumn(
        "max_similarity", F.greatest(*[F.col(f"`sim_{n}`") for n in names]))
    best = None
    for n in names:
        cond = F.col(f"`sim_{n}`") == F.col("max_similarity")
        best = F.when(cond, F.lit(n)) if best is None else best.when(cond, F.lit(n))
    label = F.when(F.col("max_similarity") < threshold, F.lit(other)).otherwise(best)
    return scored.select(F.col(text_col), label.alias("category_nlp"), "max_similarity",
                         *[F.col(f"`sim_{n}`") for n in names])


def question_categories(questions: DataFrame, encoder: Encoder,
                        threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Category of every distinct catalogue question text."""
    texts = questions.select(F.col("question_text").alias("question"))
    return categorize(embed_texts(texts, "question", encoder), prototype_vectors(encoder),
                      threshold=threshold)


def categories_from(raw: RawTables) -> DataFrame:
    return question_categories(raw.questions, WordPieceEncoder.from_tokens(raw.encoder_tokens))


def embedded_from(raw: RawTables) -> DataFrame:
    texts = raw.questions.select(F.col("question_text").alias("question"))
    return embed_texts(texts, "question", WordPieceEncoder.from_tokens(raw.encoder_tokens))


def question_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Topic category of each distinct question text in the catalogue."""
    return categories_from(RawTables(spark, root))


def embed_question_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct question text with its embedding, encoded once."""
    return embedded_from(RawTables(spark, root))


# ------------------------------------------------------------ cleaning

# Particles that Korean attaches to nouns. One is taken off where at least two
# syllables remain, as shorter words often end in the same letters by chance.
PARTICLES = ("에서 에게 한테 께서 으로 이랑 하고 부터 까지 처럼 마다 은 는 이 가 을 를 와 과 도 만 에 로 의 랑").split()
PARTICLE_END = f"(?<=[가-힣]{{2}})({'|'.join(PARTICLES)})$"
# A word in at least this share of the distinct texts says nothing about any of them.
FILLER_SHARE = 0.2


def keywords(c: F.Column) -> F.Column:
    """The words of a text in lower case, without punctuation and particles."""
    words = F.split(F.trim(F.regexp_replace(F.lower(c), r"[\p{P}\s]+", " ")), " ")
    return F.filter(F.transform(words, lambda w: F.regexp_replace(w, PARTICLE_END, "")), lambda w: w != "")


def clean_texts(texts: DataFrame, text_col: str = "question", filler_share: float = FILLER_SHARE) -> DataFrame:
    """Each distinct text with ``processed``, its keywords without filler words.

    Filler words are found by counting: those in at least ``filler_share`` of the
    texts. The share bounds their number, so they are sent to every task. Words
    keep their surface form otherwise. Null texts are left out.
    """
    found = (texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
             .withColumn("words", keywords(F.col(text_col))))
    least = found.agg((F.count(F.lit(1)) * filler_share).alias("least"))
    filler = (found.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
              .join(F.broadcast(least), F.col("count") >= F.col("least"))
              .agg(F.collect_list("word").alias("filler")))
    kept = F.filter("words", lambda w: ~F.array_contains("filler", w))
    return found.join(F.broadcast(filler)).select(text_col, F.array_join(kept, " ").alias("processed"))


def question_text_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct question text with its keyword form."""
    return clean_texts(RawTables(spark, root).questions.select(F.col("question_text").alias("question")))


# ------------------------------------------------------------ clustering

def cluster_texts(vectors: DataFrame, text_col: str = "question", vec_col: str = "embedding",
                  ks=range(4, 9), seed: int = 42) -> DataFrame:
    """Cluster embedded texts for each k, keep the k with the best silhouette.

    The first k wins ties. Returns text, chosen k, cluster and that k's
    silhouette.
    """
    from ..operators.clustering import kmeans_fits, label_by_size, silhouettes

    first = vectors.select(F.size(vec_col)).first()
    cols = [f"e{i}" for i in range(first[0] if first else 0)]
    shared_dir(vectors.sparkSession)  # makes sure a checkpoint folder is configured
    wide = vectors.select(text_col, *[F.col(vec_col)[i].cast("double").alias(c) for i, c in enumerate(cols)]).checkpoint()
    fits = kmeans_fits(wide, cols, ks, seed) if cols else {}
    none = lambda kind: F.lit(None).cast(kind)
    if not fits:
        return wide.select(text_col, none("int").alias("k"), none("int").alias("cluster"), none("double").alias("silhouette"))
    labelled = wide
    for k in sorted(fits):
        labelled = label_by_size(labelled, cols, fits[k], f"cluster_{k}")
    scores = silhouettes(labelled, cols, [f"cluster_{k}" for k in sorted(fits)]).first().asDict()
    k = max(sorted(fits), key=lambda k: scores[f"cluster_{k}"])
    return labelled.select(text_col, F.lit(k).alias("k"), F.col(f"cluster_{k}").alias("cluster"),
                           F.lit(scores[f"cluster_{k}"]).alias("silhouette"))


def cluster_question_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct question texts clustered by embedding, k chosen from 4 to 8."""
    return cluster_texts(embedded_from(RawTables(spark, root)))
