"""Made-up labelled findings to train the secret filter where no reviewed ones exist.

Values come from hashes of the row number: nothing here is or was a working credential.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: (text before, value, text after, path, is a secret); {40} stands for 40 hexadecimal digits, {b40} for base64,
#: {l8} for letters, {d4} for digits, {w} for a common word.
EXAMPLES = [
    ('token = "', "{40}", '"', "", 1), ("api_key: ", "{32}", "\n", "config/settings.yml", 1), ("secret='", "{b40}", "'", "src/app.py", 1),
    ("AWS_SECRET_ACCESS_KEY=", "{b40}", "\n", ".env", 1), ("Authorization: Bearer ", "{b64}", '"', "client.js", 1),
    ('"password": "', "{b24}", '"', "deploy.json", 1), ("the access token is ", "{40}", " and", "", 1), ("private_key = ", "{64}", "", "", 1),
    ("export GITHUB_TOKEN=", "ghp_{b36}", "\n", "run.sh", 1), ("passwd ", "{b20}", " ", "notes.txt", 1), ("auth_token => '", "{32}", "'", "", 1),
    ("commit ", "{40}", "\n", "", 0), ("sha256:", "{64}", " ", "package-lock.json", 0), ("md5 checksum ", "{32}", "  file", "", 0),
    ("integrity: sha512-", "{b64}", "\n", "yarn.lock", 0), ("uuid = ", "{8}-{4}-{4}-{4}-{12}", " ", "", 0), ("revision ", "{40}", ".", "CHANGES", 0),
    ("call ", "{d16}", " now", "", 0), ("card ", "{d16}", " and", "", 0), ("the order ", "{d18}", " of", "", 0), ("in that ", "{d16}", " for", "", 0),
    ("see ", "release-notes-version-{d4}", " for", "", 0), ("/", "static/images/header{d2}/background", ".png", "index.html", 0),
    ('token = "', "your-access-token-here-{d2}", '"', "README.md", 0), ("password: ", "example_password_{d4}", "\n", "docs/setup.md", 0),
    ('api_key = "', "test_key_{d8}_sample", '"', "tests/test_client.py", 0), ("secret = ", "xxxxxxxxxxxxxxxx{d2}", "\n", "", 0),
    ("def ", "test_user_can_change_password_{d2}", "():", "tests/test_user.py", 0), ("", "----------------{d2}", "", "", 0),
    ('password = "', "{l6}!{d2}", '"', "", 1), ("password: ", "{l4}@{d4}#{l2}", "\n", "config.yml", 1), ("the password is ", "{l6}{d2}!", " and", "", 1),
    ("DB_PASSWORD=", "{l8}", "\n", ".env", 1), ("pwd='", "{l4}{d2}", "'", "", 1), ("password ", "{l4}-{d4}!{l4}", " for", "", 1),
    ("api_key = ", "{l24}", "\n", "", 1), ('secret: "', "{l40}", '"', "", 1), ('passphrase = "', "{w} {w} {l6} {d2}", '"', "", 1),
    ("", "{40}", "", "", 1), ("DEPLOY=", "{40}", "\n", ".env", 1), ("export SIGNING_KEY=", "{b40}", "\n", "run.sh", 1), ("https://host.example/v1?key=", "{32}", "&page=2", "", 1),
    ("{b60}\n", "{b64}", "\n{b60}", "", 1), ("-----BEGIN RSA PRIVATE KEY-----\n", "{b64}", "\n{b60}", "", 1), ("{b60}\n", "{b24}==", "\n-----END RSA PRIVATE KEY-----", "", 1),
    ("we use ", "ghp_{b36}", " for", "", 1), ("with ", "{b40}", " in", "", 1), ("that ", "{40}", " was", "", 1),
    ("the secret ", "{w}", " of", "", 0), ("a token ", "{w}", " the", "", 0), ("the password is ", "{w}", " and", "", 0), ("author: ", "{w}", " ", "", 0),
    ("authors ", "{w}", ", ", "", 0), ("password: ", "{w}", " to", "docs/setup.md", 0), ("the ", "{w}{w}{w}{w}", " of", "", 0), ("see ", "{w}/{w}/{w}/{w}", " ", "", 0),
    ("def ", "{w}_{w}_{w}_{w}", "(", "src/app.py", 0), ("a ", "{w}-{w}-{w}-{w}", " ", "", 0), ("", "--------------------", "\n", "", 0), ("", "aaaaaaaaaaaaaaaaaaaaaaaa", "", "", 0),
    ("", "a" * 300, "", "", 0), ("", "x" * 60, "", "", 0), ("", "0" * 64, "", "", 0), ("", "ab" * 40, "", "", 0), ("", "-" * 120, "", "", 0),
]
COMMON = ("required", "garden", "changed", "between", "language", "people", "Smith", "until", "number", "which", "simple", "is", "of", "with", "water", "country")


def made_findings(spark: SparkSession, per_example: int = 100) -> DataFrame:
    """(before, candidate, after, path, is_secret), ``per_example`` rows for each kind of example."""
    examples = F.array(*[F.struct(
        F.lit(b).alias("before"), F.lit(v).alias("candidate"), F.lit(a).alias("after"), F.lit(p).alias("path"), F.lit(float(y)).alias("is_secret")
    ) for b, v, a, p, y in EXAMPLES])
    rows = spark.range(len(EXAMPLES) * per_example).select("id", F.get(examples, (F.col("id") % len(EXAMPLES)).cast("int")).alias("e"))
    seed, value = F.col("id").cast("string"), F.col("e.candidate")
    hexes = F.sha2(seed, 512)
    letters = F.translate(F.base64(F.unhex(hexes)), "\r\n=", "")
    digits = F.rpad(F.translate(hexes, "abcdef", ""), 20, "7")
    for n in (4, 8, 12, 32, 40, 64):
        value = F.replace(value, F.lit(f"{{{n}}}"), F.substring(hexes, 1, n))
    for n in (20, 24, 36, 40, 64):
        value = F.replace(value, F.lit(f"{{b{n}}}"), F.substring(letters, 1, n))
    for n in (2, 4, 8, 16, 18):
        value = F.replace(value, F.lit(f"{{d{n}}}"), F.substring(digits, 1, n))
    plain = F.translate(letters, "0123456789+/", "")
    for n in (2, 4, 6, 8, 24, 40):
        value = F.replace(value, F.lit(f"{{l{n}}}"), F.substring(plain, 1, n))
    common = F.array(*[F.lit(w) for w in COMMON])
    for i in range(4):  # each place has a word of its own
        word = F.get(common, F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(COMMON))).cast("int"))
        value = F.regexp_replace(value, F.lit(r"^(.*?)\{w\}"), F.concat(F.lit("$1"), word))
    line = F.substring(F.translate(F.base64(F.unhex(F.sha2(F.concat(seed, F.lit(" line")), 512))), "\r\n=", ""), 1, 60)
    before, after = (F.replace(F.col(f"e.{side}"), F.lit("{b60}"), line).alias(side) for side in ("before", "after"))
    return rows.select(before, value.alias("candidate"), after, "e.path", "e.is_secret")
