"""Surrogates for personal data. All names, addresses, numbers and keys here are made up."""

import re
import time

from ridegap.llm import pseudonyms


def replaced(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonyms.replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_more_short_addresses_than_surrogates_of_their_length(spark):
    got = replaced(spark, " ".join(f"a@site{i}.example" for i in range(3000)))[0].split()
    assert len(set(got)) == 3000 and not any("site" in g for g in got)


def test_phone_numbers_in_national_groupings(spark):
    numbers = ["+49 151 12345678", "(030) 1234567", "06 12 34 56 78", "030/1234567", "+33 6 12 34 56 78", "+7 912 345-67-89", "07700 900123", "+4915112345678", "+1 (212) 555-0100"]
    for number, text in zip(numbers, replaced(spark, *(f"call {n} now" for n in numbers))):
        assert number not in text and text.startswith("call ") and text.endswith(" now")
        assert sum(c.isdigit() for c in text) == sum(c.isdigit() for c in number)
        assert not set(number.split()[-1:]) & set(text.split())


def test_quoted_values_after_words_for_secrets(spark):
    value = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
    texts = [f'token = "{value}"', f'TOKEN = "{value.upper()}"', f"api_key: '{value}'", f'{{"client_secret": "{value}"}}', 'password="correct-horse"', '"key": "description"']
    got = replaced(spark, *texts)
    assert not any(value in g.lower() or "horse" in g for g in got) and got[5] == texts[5]
    assert got[0].upper() == got[1] and got[0].startswith('token = "') and len(got[0]) == len(texts[0])


def test_people_with_titles_initials_and_several_names(spark):
    people = ["Sarah Khan", "Dr. Khan", "John F. Kennedy", "John Fitzgerald Kennedy", "Prof. Dr. Aylin O'Connor", "Anna-Lena van der Berg", "Peter McDonald"]
    for person, text in zip(people, replaced(spark, *(f"we met {p}, then left" for p in people))):
        names = [n for n in person.replace("-", " ").replace("'", " ").split() if len(n) > 3 and n[0].isupper() and n != "Prof."]
        assert text.startswith("we met ") and text.endswith(", then left") and not any(n in text for n in names)


def test_later_mentions_by_one_name_get_the_same_surrogate(spark):
    got, other = replaced(spark, "Anna Schmidt spoke. Schmidt said: The SCHMIDT family thanks Anna.", "The Schmidt hammer and Anna")
    first, last = got.split()[:2]
    assert got == f"{first} {last} spoke. {last} said: The {last.upper()} family thanks {first}." and last != "Schmidt" and first != "Anna"
    assert other == "The Schmidt hammer and Anna"


def test_a_megabyte_of_quoted_text_is_one_secret_and_hexadecimal_stays_so(spark):
    value = "9b0b3c6a43eb78aa99cb-d7049c572391524f37a8"
    long = "0123456789aB+/" * 75_000
    start = time.monotonic()
    got, short = replaced(spark, f'token = "{long}"', f'token = "{value}"')
    assert time.monotonic() - start < 120
    assert len(got) == len(long) + 10 and long[:40] not in got
    assert re.fullmatch('token = "[0-9a-f]{20}-[0-9a-f]{20}"', short) and value not in short


def test_card_numbers_keep_a_valid_check_digit(spark):
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "4012888888881881"]
    for card, text in zip(cards, replaced(spark, *(f"card {c} expired" for c in cards))):
        digits = [int(c) for c in text if c.isdigit()]
        assert card not in text and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"card {card} expired")
        assert sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0


def test_phone_surrogates_come_from_ranges_that_reach_nobody(spark):
    abroad, *local = replaced(spark, "call +49 151 12345678 now", "call (212) 736-5000 now", "call 415-736-5000 now")
    assert re.fullmatch(r"call \+99 9\d\d \d{8} now", abroad)
    assert re.fullmatch(r"call \(\d{3}\) 555-01\d\d now", local[0]) and re.fullmatch(r"call \d{3}-555-01\d\d now", local[1])
