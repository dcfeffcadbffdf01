"""Text expressions for the uncertainty documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentence used when a document covers several measurands, and the lead-in of
# the sentence naming a single measurand.
MULTIPLE_MARKER = "multiple"
MULTIPLE_SENTENCE = "The measurands for the procedure are described in the following table:"
SINGLE_LEAD_IN = "The measurand is the "


def measurand_sentence(measurand: Column | str) -> Column:
    """Sentence describing the measurand; exactly 'multiple' gives the table lead-in."""
    m = F.col(measurand) if isinstance(measurand, str) else measurand
    return (F.when(m.isNull(), F.lit(None).cast("string"))
            .when(m == F.lit(MULTIPLE_MARKER), F.lit(MULTIPLE_SENTENCE))
            .otherwise(F.concat(F.lit(SINGLE_LEAD_IN), m)))
