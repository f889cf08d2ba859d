"""Feature column definitions and their encoding as feature vectors."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, lit, when

from tarmac.functions.parsing import is_finite
from tarmac.operators.cleaning import drop_incomplete
from tarmac.operators.lookup import Lookup
from tarmac.operators.ranking import running_totals
from tarmac.operators.reshaping import stack
from tarmac.workspace import create_local_dataframe, materialise

LABEL = "label"


@dataclass(frozen=True)
class Features:
    """A model's input columns. Numeric columns are used as is; categorical columns are one-hot encoded."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def without(self, name: str | None) -> "Features":
        return Features(
            *[
                tuple(col for col in cols if col != name)
                for cols in (self.numeric, self.categorical)
            ]
        )

    def scorable(self, df: DataFrame) -> DataFrame:
        """Drop rows missing any numeric feature. Null categories are allowed."""
        return drop_incomplete(df, self.numeric)

    def trainable(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose label and numeric features are all present and finite."""
        return df.filter(
            reduce(and_, [is_finite(F.col(name)) for name in (*self.numeric, LABEL)])
        )


# Features available before departure. To avoid target leakage, never add either delay: the arrival
# delay is the label, and the departure delay is a close proxy for it.
FLIGHT_FEATURES = Features(
    numeric=("flight_month", "day_of_month", "distance", "crs_dep_time"),
    categorical=("carrier_code", "origin"),
)


def stack_categories(df: DataFrame, features: Features, *keep_cols: str) -> DataFrame:
    """Unpivot the categorical features into `feature` and `category` columns."""
    return stack(
        df,
        keep_cols,
        [
            {"feature": lit(name), "category": F.col(name)}
            for name in features.categorical
        ],
    )


@dataclass(frozen=True)
class Vocabulary:
    """The categories seen in training, indexed the same way as in the classifier.

    A feature's k categories get indices 0 to k-1 by descending frequency, with ties broken in code
    point order. Index k is reserved for unseen and null values. The vocabulary is kept as a DataFrame
    and applied with joins, so it does not need to fit in the memory of a single machine.
    """

    features: Features
    categories: DataFrame
    sizes: dict[str, int]

    @classmethod
    def learn(cls, train: DataFrame, features: Features) -> "Vocabulary":
        counts = (
            stack_categories(train, features)
            .filter(F.col("category").isNotNull())
            .groupBy("feature", "category")
            .agg(count("*").alias("training_rows"))
        )
        ranked, sizes = running_totals(
            counts,
            order=[desc("training_rows"), F.col("category"), F.col("feature")],
            totals={
                name: (F.col("feature") == name).cast("int")
                for name in features.categorical
            },
        )
        rank_in_feature = coalesce(
            *[
                when(F.col("feature") == name, F.col(name))
                for name in features.categorical
            ]
        )
        index = (rank_in_feature - 1).cast("int").alias("category_index")
        return cls(
            features,
            materialise(ranked.select("feature", index, "category", "training_rows")),
            sizes,
        )

    def table(self) -> DataFrame:
        """Return `feature`, `category_index`, `category` and `training_rows`, including each unseen-value index."""
        unseen_rows = [(name, size, None, 0) for name, size in self.sizes.items()]
        return self.categories.union(
            create_local_dataframe(
                self.categories.sparkSession, unseen_rows, self.categories.schema
            )
        )

    def width(self, feature: str) -> int:
        """Return the length of the feature's one-hot vector."""
        return self.sizes[feature] + 1

    def index(self, df: DataFrame) -> DataFrame:
        """Add a `<feature>_index` column with the one-hot index of each categorical feature."""
        can_broadcast = Lookup.measured(self.categories).small
        for name, unseen_index in self.sizes.items():
            index_col = f"{name}_index"
            lookup_df = self.categories.filter(F.col("feature") == name).select(
                F.col("category").alias(name), F.col("category_index").alias(index_col)
            )
            df = (
                Lookup(lookup_df, can_broadcast)
                .attach(df, [name], "left")
                .fillna({index_col: unseen_index})
            )
        return df

    def vector_entries(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the feature vector of each scorable row in sparse form, with one row per non-zero entry.

        A vector holds the numeric features followed by each categorical feature's one-hot block. The
        output columns are `keep_cols`, `slot`, `slot_value` and `width` (the vector length).
        """
        numeric_cols = self.features.numeric
        entries = [
            {"slot": lit(slot), "slot_value": F.col(name).cast("double")}
            for slot, name in enumerate(numeric_cols)
        ]
        width = len(numeric_cols)
        for name in self.features.categorical:
            entries.append(
                {"slot": width + F.col(f"{name}_index"), "slot_value": lit(1.0)}
            )
            width += self.width(name)
        stacked = stack(self.index(self.features.scorable(df)), keep_cols, entries)
        return stacked.filter(F.col("slot_value") != 0).withColumn("width", lit(width))
