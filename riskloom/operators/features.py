"""Model inputs: label encoding, the feature matrix and the seeded stratified split.

The five categorical loan attributes are encoded as the 0-based rank of their value
among the sorted distinct values (code-point order, NULL read as the text 'None'),
and used as plain numbers, as the scoring models were designed.

The split takes the rows of each class with the smallest ``md5('<seed>:<loan_id>')``.
Counting rows per hash prefix, then per longer prefix inside the one where the test
quota ends, gives the hash at which each class is cut; which side of it a row is on is
then a plain comparison, with no join, sort or window over the book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.session import stored

CATEGORICAL_FEATURES = ["grade", "sub_grade", "employment_length", "home_ownership", "purpose"]
NUMERIC_FEATURES = ["installment", "open_accounts", "loan_amount"]
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
MISSING_CATEGORY = "None"
LABEL = "is_default"

# Hex digits by which the search for a cut lengthens its prefixes: 4096 counts per class.
PREFIX_DIGITS = 3


def label_encode_features(loans: DataFrame, features: list[str] | None = None) -> DataFrame:
    """(feature, value, index): 0-based code-point rank of each distinct value."""
    features = features or CATEGORICAL_FEATURES
    values = loans.select(*[F.coalesce(F.col(f), F.lit(MISSING_CATEGORY)).alias(f) for f in features])
    # Loans share few combinations of values, so those are told apart before they are taken apart.
    distinct = values.distinct().unpivot([], features, "feature", "value").distinct()
    w = Window.partitionBy("feature").orderBy("value")
    return distinct.select("feature", "value",
                           (F.row_number().over(w) - 1).cast("int").alias("index"))


def apply_encoding(df: DataFrame, encoding: DataFrame,
                   features: list[str] | None = None) -> DataFrame:
    """Replace each categorical column by its encoded index (double)."""
    out = df
    for f in features or CATEGORICAL_FEATURES:
        index = encoding.where(F.col("feature") == f).select(
            F.col("value").alias(f), F.col("index").cast("double").alias(f"_{f}"))
        out = (out.withColumn(f, F.coalesce(F.col(f), F.lit(MISSING_CATEGORY))).join(index, f, "left")
               .withColumn(f, F.col(f"_{f}")).drop(f"_{f}"))
    return out.select(*df.columns)


def usable_loans(loans: DataFrame) -> DataFrame:
    """Loans with all the numbers that the models need."""
    return loans.where(F.col("installment").isNotNull() & F.col("open_accounts").isNotNull()
                       & F.col("loan_amount").isNotNull())


def labelled_loans(loans: DataFrame) -> DataFrame:
    """loan_id and label of the feature matrix's rows: all that the split needs."""
    return usable_loans(loans).select("loan_id", C.default_flag("loan_status").cast("int").alias(LABEL))


def build_feature_matrix(loans: DataFrame, encoding: DataFrame | None = None) -> DataFrame:
    """loan_id, the eight features as doubles in fixed order, and the 0/1 label.

    Rows missing installment, open_accounts or loan_amount are left out; the encoding
    is fitted on all loans rows unless one is given."""
    if encoding is None:
        # Read back from a table, whose size Spark knows when it chooses the joins.
        encoding = stored(label_encode_features(loans), "feature-encoding")
    base = usable_loans(loans).select("loan_id", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES,
                         C.default_flag("loan_status").alias(LABEL))
    encoded = apply_encoding(base, encoding)
    return encoded.select("loan_id", *[F.col(f).cast("double").alias(f) for f in FEATURES],
                          F.col(LABEL).cast("int").alias(LABEL))


def split_hash(loan_id: str | Column = "loan_id", seed: str = "42") -> Column:
    """Lowercase hex MD5 of '<seed>:<loan_id>' -- the split's ordering key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), C.col(loan_id).cast("string")))


def class_quotas(counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Test rows per class: t = ceil(fraction * n) shared by largest remainder
    (ties to the larger class), computed in exact integer arithmetic."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    num, den = _fraction(test_fraction)
    t = -(-num * n // den)
    quotas = {c: t * k // n for c, k in counts.items()}
    left = t - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(t * counts[c] % n), -counts[c], c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def _fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(x))
    return f.numerator, f.denominator


def hash_cuts(keyed: DataFrame, quotas: dict[str, tuple[int, int]], label: str = LABEL) -> dict[str, str]:
    """Per named quota ``(class, rows)``, the hash below which so many rows of the class lie.

    ``keyed`` has ``label`` and the hex hash ``_h``. Only counts per prefix reach the
    driver. Rows with one hash are never parted.
    """
    cuts: dict[str, str] = {}
    inside = {name: ("", rows) for name, (_, rows) in quotas.items()}
    length = 0
    while inside:
        length += PREFIX_DIGITS
        within = F.lit(False)
        for name, (prefix, _) in inside.items():
            within = within | ((F.col(label) == quotas[name][0]) & F.col("_h").startswith(prefix))
        counts = (keyed.where(within).groupBy(label, F.substring("_h", 1, length).alias("prefix"))
                  .agg(F.count(F.lit(1)).alias("n")).orderBy("prefix").collect())
        for name, (outer, need) in list(inside.items()):
            del inside[name]
            cuts[name] = "g"  # above every hex digit: the whole class
            for row in counts:
                if row[label] != quotas[name][0] or not row["prefix"].startswith(outer):
                    continue
                if row["n"] > need:
                    cuts[name] = row["prefix"]
                    if need and length < 32:
                        inside[name] = (row["prefix"], need)
                    break
                need -= row["n"]
    return cuts


def in_test(matrix: DataFrame, test_fraction: float = 0.2, seed: str = "42", label: str = LABEL) -> Column:
    """Whether a row of ``matrix`` is a test row of its exact, class-preserving seeded split."""
    keyed = matrix.select(label, split_hash("loan_id", seed).alias("_h"))
    rows = {r[label]: r["n"] for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = {str(c): (c, q) for c, q in class_quotas(rows, test_fraction).items()}
    below = F.lit(False)
    for name, cut in hash_cuts(keyed, quotas, label).items():
        below = below | ((F.col(label) == quotas[name][0]) & (split_hash("loan_id", seed) < cut))
    return below


def stratified_folds(rows: DataFrame, folds: int = 5, key: str | Column = "loan_id", seed: str = "42",
                     label: str = LABEL) -> Column:
    """The fold, from 1, of a row of ``rows``; NULL where ``label`` is.

    Folds follow the hash of ``key``, which must be unique. Within a class, their sizes
    differ by one at most."""
    keyed = rows.where(F.col(label).isNotNull()).select(label, split_hash(key, seed).alias("_h"))
    sizes = {r[label]: r["n"] for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = {f"{c}/{k}": (c, n * k // folds) for c, n in sizes.items() for k in range(1, folds)}
    cuts = hash_cuts(keyed, quotas, label)
    fold = F.lit(None).cast("int")
    for c in sizes:
        passed = [(split_hash(key, seed) >= cuts[f"{c}/{k}"]).cast("int") for k in range(1, folds)]
        fold = F.when(F.col(label) == c, sum(passed, F.lit(1))).otherwise(fold)
    return fold


def stratified_split(matrix: DataFrame, test_fraction: float = 0.2, seed: str = "42",
                     label: str = LABEL) -> DataFrame:
    """loan_id, label and ``in_test`` for an exact, class-preserving seeded split."""
    return matrix.select("loan_id", label, in_test(matrix, test_fraction, seed, label).alias("in_test"))
