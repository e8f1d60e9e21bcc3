"""Property tests: column rules on random text against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cutover.functions.contact import PERSONAL_EMAIL, email_type, phone_valid
from cutover.functions.keys import safe_bigint
from cutover.functions.text import csv_list

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
KEY_TEXT = st.one_of(
    st.text(alphabet="0123456789", min_size=0, max_size=25),
    st.text(alphabet="0123456789 -+x\n٣", min_size=0, max_size=8),
)


def py_key(s):
    if s is not None and re.fullmatch(r"[0-9]+", s) and int(s) < 2**63:
        return int(s)
    return None


def py_csv(s):
    if s is None:
        return None
    return [x.strip(" ") for x in s.split(",") if x.strip(" ") != ""]


def py_email(s):
    if s is None or s == "":
        return "none"
    return "personal" if re.search(PERSONAL_EMAIL, s.lower()) else "corporate"


def py_phone(s):
    if s is None:
        return False
    digits = re.sub(r"[^0-9]", "", re.sub(r"^\+?55", "", s))
    return len(digits) in (10, 11)


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), KEY_TEXT), min_size=1, max_size=30))
def test_safe_bigint_property(spark, values):
    assert run(spark, values, safe_bigint) == [py_key(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab, \t", max_size=15)), min_size=1, max_size=30))
def test_csv_list_property(spark, values):
    assert run(spark, values, csv_list) == [py_csv(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB@.gmailoutkcm.r7ig -", max_size=20)), min_size=1, max_size=30))
def test_email_type_property(spark, values):
    assert run(spark, values, email_type) == [py_email(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+5 ()-", max_size=18)), min_size=1, max_size=30))
def test_phone_property(spark, values):
    assert run(spark, values, phone_valid) == [py_phone(v) for v in values]
