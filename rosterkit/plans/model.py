"""A model of which postal addresses return mail.

Features come only from the address itself, the mail permission and the
update date; they are computed with native expressions and fed to a Spark ML
gradient-boosted tree classifier, which trains with distributed tree
aggregation. Rows are split by their export sequence number: every fifth row
is held out and scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions import parse_flag, strip_space, with_dates
from rosterkit.sources.extracts import Extracts

# Street lines that stand for "no deliverable address".
NON_ADDRESS_WORDS = r"(?i)\b(unknown|returned|general delivery|no address|none|moved|deceased|n/?a)\b"
PO_BOX = r"(?i)\bp\.?\s*o\.?\s*box\b"


def address_features(addresses: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric features per address row; returns the frame and the feature names."""
    df = with_dates(addresses, {"__ts": "last_updated_on"})
    street = F.col("address_line_1")
    zip_code = strip_space("zip_code")
    state = F.col("state_abbr")
    mail = parse_flag("mail_allowed")
    feats = {
        "street_missing": street.isNull(),
        "street_upper": (street == F.upper(street)) & street.rlike("[A-Za-z]"),
        "street_placeholder": F.coalesce(street.rlike(NON_ADDRESS_WORDS), F.lit(False)),
        "street_po_box": F.coalesce(street.rlike(PO_BOX), F.lit(False)),
        "street_no_number": F.coalesce(~street.rlike(r"^\s*\d"), F.lit(False)),
        "street_length": F.coalesce(F.length(street), F.lit(0)),
        "city_missing": F.col("city").isNull(),
        "zip_missing": zip_code.isNull(),
        "zip_five": F.coalesce(zip_code.rlike(r"^\d{5}$"), F.lit(False)),
        "zip_plus_four": F.coalesce(zip_code.rlike(r"^\d{5}-\d{4}$"), F.lit(False)),
        "zip_decimal": F.coalesce(zip_code.rlike(r"\.0$"), F.lit(False)),
        "zip_short": F.coalesce(F.length(zip_code) < 5, F.lit(False)),
        "state_missing": state.isNull(),
        "state_two_upper": F.coalesce(state.rlike(r"^[A-Z]{2}$"), F.lit(False)),
        "mail_refused": F.coalesce(~mail, F.lit(False)),
        "mail_unknown": mail.isNull(),
        "date_missing": F.col("__ts").isNull(),
        "update_year": F.coalesce(F.year("__ts"), F.lit(0)),
    }
    out = df.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in feats.items()})
    return out, list(feats)


def bad_address_model(spark: SparkSession, folder: str, holdout: int = 5, seed: int = 7) -> DataFrame:
    """Trains on rows whose ``ord`` is not a multiple of ``holdout`` and scores the rest.

    Rows whose bad-address flag cannot be read are neither trained on nor
    scored. Returns ``(ord, p_bad)`` for every labelled held-out row.
    """
    addresses = Extracts.of(spark, folder)["member_addresses"]
    labelled = addresses.withColumn("label", parse_flag("bad_address").cast("double")).where(
        F.col("label").isNotNull())
    feats, names = address_features(labelled)
    train = feats.where(F.col("ord") % holdout != 0)
    test = feats.where(F.col("ord") % holdout == 0)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("ord", vector_to_array("probability")[1].alias("p_bad"))
