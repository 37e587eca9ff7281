"""Phone, email, website and URL expressions against hand-derived cases."""

from pyspark.sql import functions as F

from leadlake.functions.emails import find_emails, validate_email
from leadlake.functions.phones import DialRule, dial_key, find_phones, normalize_phone
from leadlake.functions.web import is_real_website, js_uri_encode, resolve_website, url_host

PLAN = [
    DialRule("IN", "91", "0", r"[6-9]\d{9}"),
    DialRule("IN", "91", "0", r"(?:11|20|22|33|40|44|80)\d{8}"),
    DialRule("IN", "91", "0", r"[2-8]\d{2}\d{7}"),
    DialRule("US", "1", "1", r"[2-9]\d{2}[2-9]\d{6}"),
    DialRule("GB", "44", "0", r"7\d{9}"),
]


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_phone(spark):
    got = one_col(spark, ["+91-9876543210", "098765 43210", "(98765) 43210", " 9876543210 ", "919876543210",
                          "12345", "", None, "+1 (202) 555-0123", "0044 7911 123456", "+91 12345", "080-23773143",
                          "98765 43210", "9876543210x"],
                  lambda c: normalize_phone(c, PLAN))
    assert got == ["+919876543210", "+919876543210", "+919876543210", "+919876543210", "+919876543210",
                   None, None, None, "+12025550123", "+447911123456", None, "+918023773143",
                   "+919876543210", None]


def test_dial_key(spark):
    got = one_col(spark, ["+919876543210", "09876543210", "9876543210", "9123456789", "+12025550123"], dial_key)
    assert got == ["919876543210", "919876543210", "919876543210", "9123456789", "+12025550123"]


def test_find_phones(spark):
    got = one_col(spark, ["+91 98765-43210 or 09876543210", "1198765432100000", "none here", None], find_phones)
    assert got == [["+919876543210", "09876543210"], ["9876543210"], [], []]


def test_validate_email(spark):
    got = one_col(spark, ["  Hi@Shop.Example. ", "noreply@shop.example", "a@mail2.example.com", "a@latest.com",
                          "a@b", "", None, " Sales@Shop.Example "], validate_email)
    assert got == ["hi@shop.example", None, None, None, None, None, None, "sales@shop.example"]


def test_find_emails(spark):
    got = one_col(spark, ["A@Shop.example. a@shop.example b@example.com poweruser@shop.example"], find_emails)
    assert got == [["a@shop.example"]]


def test_real_website(spark):
    got = one_col(spark, ["https://shop.example", "https://Instagram.com/a", "https://box.com", "N/A", "a.in",
                          None, " None "], is_real_website)
    assert got == [True, False, False, False, False, False, False]


def test_resolve_website(spark):
    df = spark.createDataFrame(
        [("https://www.go.example/url?q=https%3A%2F%2Fshop.example%2Fa+b&sa=U", "Website"),
         (None, "shop.example"), ("", " go.example "), ("http://x.example", "t"), ("https://go.example/url?q=%zz", "")],
        "href string, text string")
    got = [r[0] for r in df.select(resolve_website("href", "text")).collect()]
    # A bad escape keeps the raw parameter, which is then used as the website.
    assert got == ["https://shop.example/a+b", "https://shop.example", None, "http://x.example", "https://%zz"]


def test_uri_encode_and_host(spark):
    assert one_col(spark, ["Hi A&B (it's 4+) ~ok! é"], js_uri_encode) == [
        "Hi%20A%26B%20(it's%204%2B)%20~ok!%20%C3%A9"]
    assert one_col(spark, ["https://WWW.Example.com/a?b#c", "no-scheme/path", "http://h:80?x"], url_host) == [
        "www.example.com", "no-scheme", "h:80"]
