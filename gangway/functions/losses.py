"""Per-row loss functions for a predicted probability and a 0/1 label.

Probabilities are clipped first because ``log(0)`` is null in Spark, and an average would silently skip those rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, when

from gangway.functions.columns import ColumnLike, as_column
from gangway.functions.numeric import clip

LABEL_SMOOTHING = 0.1
CROSS_ENTROPY_EPSILON = 1e-7
FOCAL_EPSILON = 1e-9


def cross_entropy_loss(
    label: ColumnLike, probability: ColumnLike, smoothing: float = LABEL_SMOOTHING
) -> Column:
    """Compute cross-entropy with label smoothing, which shifts the label ``smoothing / 2`` towards the other class."""
    p = clip(probability, CROSS_ENTROPY_EPSILON, 1 - CROSS_ENTROPY_EPSILON)
    target = as_column(label) * (1 - smoothing) + smoothing / 2
    return -(target * log(p) + (1 - target) * log(1 - p))


def focal(
    label: ColumnLike, probability: ColumnLike, gamma: float, alpha: float
) -> Column:
    """Compute focal loss (Lin et al., 2017), a cross-entropy that down-weights well-classified examples."""
    p = clip(probability, FOCAL_EPSILON, 1 - FOCAL_EPSILON)
    positive_loss = -alpha * F.pow(1 - p, gamma) * log(p)
    negative_loss = -(1 - alpha) * F.pow(p, gamma) * log(1 - p)
    return when(as_column(label) == 1, positive_loss).otherwise(negative_loss)
