"""Published formats of common access tokens, for corpora without labelled credentials."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.frames import literal_frame

_BASE62 = string.digits + string.ascii_letters
_URL_SAFE = f"{_BASE62}-_"

# Token kind -> (prefixes, alphabet of the random suffix, length of the random suffix).
TOKEN_FORMATS = {
    "github": (("ghp_", "gho_", "ghs_"), _BASE62, 36),
    "gitlab": (("glpat-",), _URL_SAFE, 20),
    "google": (("AIza",), _URL_SAFE, 35),
    "hugging_face": (("hf_",), string.ascii_letters, 34),
    "npm": (("npm_",), _BASE62, 36),
    "stripe": (("sk_live_", "rk_live_"), _BASE62, 24),
}


def generate_synthetic_credentials(
    spark: SparkSession, samples_per_prefix: int = 100
) -> DataFrame:
    """Generate random credentials in the published formats, as rows of ``kind`` and ``secret``."""
    rng = random.Random(0)
    credentials = [
        (kind, prefix + "".join(rng.choices(alphabet, k=length)))
        for kind, (prefixes, alphabet, length) in TOKEN_FORMATS.items()
        for prefix in prefixes * samples_per_prefix
    ]
    return literal_frame(spark, credentials, "kind string, secret string")
