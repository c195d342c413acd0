"""Example lines that teach the secret scan what a credential looks like.

Every line is invented. Some hold a credential of a usual kind: keys, tokens and
passwords, long or short, in settings, code and addresses. The others hold what is
easily taken for one: checksums, identifiers, numbers, placeholders, names of
variables, and plain words after words like "password".
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm.secrets import candidates

HEX, LETTERS = "0123456789abcdef", string.ascii_letters + string.digits
SYLLABLES = "ba co da fer gi hol jun ka lor mi nus pel quo ris tan ver wex zor".split()
NAMES = "token secret password passwd pwd api_key apiKey access_token client_secret auth_token DB_PASSWORD credential private_key".split()
FORMS = ['{name} = "{value}"', "{name}={value}", "{name}: {value}", "{name}='{value}'", '"{name}": "{value}",', '{{"{name}":"{value}"}}', "export {name}={value}", "--{name}={value}"]
DIGEST_FORMS = ["fixed in commit {value}", "md5 checksum: {value}", "sha256 = {value}", "uuid = {value}", 'digest: "{value}"', 'etag="{value}"', "revision {value} of", "{value}"]
ADDRESSES = ["{scheme}://{user}:{value}@{host}", 'url = "{scheme}://{user}:{value}@{host}:5432/main"']
PLACEHOLDERS = """your-token-goes-here xxxxxxxxxxxxxxxx changeme <password> ${DB_PASSWORD} $TOKEN {{secret}} ******** os.environ["TOKEN"] process.env.API_KEY
    config.get_password() None null true false required optional string str String number todo example placeholder getToken() self.token request.headers""".split()
SOURCES = ["web", "src1", "app", "config/app.yml", "deploy/prod.env", "", "news", "src12"]
TRIALS = ["tests/login.py", "docs/readme.md", "examples/fixture.json"]


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def _run(rng: random.Random, letters: str, low: int, high: int) -> str:
    return "".join(rng.choices(letters, k=rng.randint(low, high)))


def _password(rng: random.Random) -> str:
    """Words with digits, capitals or signs between them, or a short random run."""
    if rng.random() < 0.4:
        return _run(rng, LETTERS + "!#$%&*+?^", 8, 20)
    parts = [w.capitalize() if rng.random() < 0.5 else w for w in (_word(rng) for _ in range(rng.randint(1, 3)))]
    return rng.choice(["", "-", "_", "!", "&", "9"]).join(parts) + _run(rng, string.digits, 1, 4) + rng.choice(["", "", "!", "#", "x"])


def _key(rng: random.Random) -> str:
    return rng.choice([
        _run(rng, HEX, 32, 32), _run(rng, HEX, 40, 40), _run(rng, HEX, 64, 64), _run(rng, string.ascii_uppercase + string.digits, 20, 20),
        _run(rng, LETTERS + "+/", 24, 60) + rng.choice(["", "=", "=="]), _run(rng, LETTERS, 3, 4) + "_" + _run(rng, LETTERS, 30, 36)])


def _harmless(rng: random.Random) -> str:
    """A value that looks like a credential or stands where one might."""
    grouped = "-".join(_run(rng, HEX, k, k) for k in (8, 4, 4, 4, 12))
    digest = rng.choice([_run(rng, HEX, 40, 40), _run(rng, HEX, 32, 32), _run(rng, HEX, 64, 64), grouped])
    number = _run(rng, string.digits, 16, 19)
    address = f"{_word(rng)}.{rng.randint(1, 99)}@mail{rng.randint(0, 9)}.example.com"
    return rng.choice([
        rng.choice(DIGEST_FORMS).format(value=digest), f"{_word(rng)} {number} {_word(rng)}", f"write to {address}", f"{_word(rng)}.{address}",
        "".join(_word(rng) for _ in range(6)), f"see https://{_word(rng)}.example.com/{_word(rng)}/{_word(rng)}-{_word(rng)}.html",
        rng.choice(FORMS).format(name=rng.choice(NAMES), value=rng.choice(PLACEHOLDERS)), rng.choice(FORMS).format(name=rng.choice(NAMES), value=_word(rng)),
        f"the {rng.choice(['secret', 'password', 'token', 'author'])}: {_word(rng)} {_word(rng)}", f"author: {_word(rng).capitalize()}",
        f"{rng.choice(['max_tokens', 'tokens', 'auth_timeout', 'password_length'])}={rng.randint(1, 9999)}"])


def example_lines(count: int, seed: int) -> list[tuple[int, str, str, str | None]]:
    """(doc_id, text, source, secret): ``count`` lines, half of them with a credential."""
    rng = random.Random(seed)
    lines = []
    for i in range(count):
        around = [" ".join(_word(rng) for _ in range(rng.randint(0, 4))) for _ in range(2)]
        source, secret = rng.choice(SOURCES), None
        kind = rng.random()
        if kind < 0.5:
            secret = _password(rng) if kind < 0.25 else _key(rng)
            if kind < 0.08:
                secret = secret.replace("#", "").replace("?", "")
                text = rng.choice(ADDRESSES).format(scheme=rng.choice(["postgres", "https", "amqp", "mysql"]), user=_word(rng), value=secret, host=_word(rng))
            else:
                text = "Authorization: Bearer " + secret if kind > 0.48 else rng.choice(FORMS).format(name=rng.choice(NAMES), value=secret)
        elif kind < 0.55:  # trial files hold credentials that open nothing
            source, text = rng.choice(TRIALS), rng.choice(FORMS).format(name=rng.choice(NAMES), value=_key(rng))
        else:
            text = _harmless(rng)
        if rng.random() < 0.05:
            text, secret = text.upper(), secret and secret.upper()
        lines.append((i, f"{around[0]} {text} {around[1]}", source, secret))
    return lines


def labelled_findings(spark: SparkSession, count: int = 6000, seed: int = 1) -> DataFrame:
    """Every candidate of ``count`` example lines, with ``label`` 1 for the line's credential."""
    lines = spark.createDataFrame(example_lines(count, seed), "doc_id bigint, text string, source string, secret string")
    secret = lines.select("doc_id", "secret")
    return candidates(lines).join(secret, "doc_id").withColumn("label", F.col("value").eqNullSafe(F.col("secret")).cast("int"))
