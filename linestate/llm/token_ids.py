"""Token ids in a DataFrame: one binary value of little-endian unsigned 32-bit integers per row.

Packed ids move between the JVM, Parquet and ``numpy.frombuffer`` as a single buffer, whereas an
array column would be converted element by element.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_ID_DTYPE = np.dtype("<u4")


def token_count(token_ids: Column | str) -> Column:
    return (F.octet_length(token_ids) / TOKEN_ID_DTYPE.itemsize).cast("long")
