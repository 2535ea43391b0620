"""The customer account behind each hand-typed shop registration.

Names, phones and birthdays are compared in a plain form: lower case, no accents,
digits only.  An account may have several versions; each field counts with the
version that agrees best.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.linkage import fit_links, link_probability, pattern
from sensorlake.runtime import written

FIELDS = 4
#: Random accounts that each registration is compared with, to see what agrees by chance.
RANDOM = 32


def _plain_letters() -> tuple[str, str]:
    """Latin small letters with accents or strokes, and the letters without."""
    accented, plain = [], []
    for code in [*range(0xDF, 0x250), *range(0x1E00, 0x1F00)]:
        name = unicodedata.name(chr(code), "")
        if name.startswith("LATIN SMALL LETTER ") and " WITH " in name:
            letter = name.removeprefix("LATIN SMALL LETTER ").split(" WITH ")[0]
            if len(letter) == 1:
                accented.append(chr(code))
                plain.append(letter.lower())
    return "".join(accented), "".join(plain)


def _names(name: Column) -> Column:
    """The parts of a name, family name last, without accents, hyphens and case."""
    low = F.regexp_replace(F.translate(F.lower(F.trim(name)), *_plain_letters()), r"[\p{M}'’-]", "")
    turned = F.regexp_replace(low, r"^([^,]+),\s*(.+)$", "$2 $1")
    return F.filter(F.split(turned, r"[^\p{L}]+"), lambda part: part != "")


def _phone(phone: Column) -> Column:
    digits = F.right(F.regexp_replace(phone, r"\D", ""), F.lit(10))
    return F.when(F.length(digits) >= 7, digits)


def _birthday(text: Column) -> Column:
    """Year, month and day as eight digits, whether or not there is such a day."""
    digits = F.regexp_replace(F.regexp_replace(F.trim(text), r"^(\d{2})/(\d{2})/(\d{4})$", "$3$1$2"), r"^(\d{4})-(\d{2})-(\d{2})$", "$1$2$3")
    return F.when(digits.rlike(r"^\d{8}$") & (digits != "00000000"), digits)


def _plain(rows: DataFrame, key: Column) -> DataFrame:
    """Key, first and last name, phone and birthday in plain form, and the blocking keys."""
    rows = rows.select(key.alias("key"), _names(F.col("customername")).alias("names"), _phone(F.col("phone")).alias("phone"), _birthday(F.col("birthday")).alias("born"))
    first = F.when(F.size("names") > 1, F.array_join(F.slice("names", F.lit(1), F.size("names") - 1), ""))
    rows = rows.select("key", first.alias("first"), F.try_element_at("names", F.lit(-1)).alias("last"), "phone", "born").distinct()
    whole = F.array_join(F.array_sort(F.array("first", "last")), " ")
    month, day = F.substring("born", 5, 2), F.substring("born", 7, 2)
    date = F.concat(F.substring("born", 1, 4), F.least(month, day), F.greatest(month, day))
    keys = [
        F.col("phone"),
        F.concat(date, F.substring("first", 1, 1)), F.concat(date, F.substring("last", 1, 1)),
        *(F.concat(whole, F.lit(" "), part) for part in (F.substring("born", 1, 4), F.substring("born", 5, 4), F.right("phone", F.lit(4)), F.substring("phone", 1, 6))),
    ]
    return rows.withColumn("blocks", F.array_distinct(F.array_compact(F.array(*(F.concat(F.lit(f"{i} "), k) for i, k in enumerate(keys))))))


def _close(a: Column, b: Column, edits: Column | int) -> Column:
    return F.levenshtein(a, b) <= edits


def _levels(sale: Column, account: Column) -> list[Column]:
    """Agreement of the fields of one plain form with those of another."""
    first, last, phone, born = ((sale[c], account[c]) for c in ("first", "last", "phone", "born"))
    third = lambda a, b: F.floor(F.greatest(F.length(a), F.length(b)) / 3)
    initial = (F.least(F.length(first[0]), F.length(first[1])) == 1) & (F.substring(first[0], 1, 1) == F.substring(first[1], 1, 1))
    swapped = F.concat(F.substring(born[0], 1, 4), F.substring(born[0], 7, 2), F.substring(born[0], 5, 2))
    known = lambda pair, level: F.when(pair[0].isNotNull() & pair[1].isNotNull(), level)
    return [
        known(first, F.when(first[0] == first[1], 0).when(initial, 2).when(_close(*first, third(*first)), 1).otherwise(3)),
        known(last, F.when(last[0] == last[1], 0).when(_close(*last, third(*last)), 1).otherwise(3)),
        known(phone, F.when(phone[0] == phone[1], 0).when(_close(*phone, 1), 1).when(_close(*phone, 2), 2).otherwise(3)),
        known(born, F.when(born[0] == born[1], 0).when((swapped == born[1]) | _close(*born, 1), 1).when(_close(*born, 2), 2).otherwise(3)),
    ]


def _pattern() -> Column:
    """Each field's best agreement over all `forms` of a registration and `_forms` of an account."""
    best = lambda i: F.array_min(F.transform("forms", lambda sale: F.array_min(F.transform("_forms", lambda account: _levels(sale, account)[i]))))
    return pattern([best(i) for i in range(FIELDS)])


def _by_key(plain: DataFrame) -> DataFrame:
    """One row for each key with all its forms and its blocking keys, as sorted numbers.

    `id` numbers the keys in their order.
    """
    numbers = F.flatten(F.collect_list(F.transform("blocks", lambda block: F.xxhash64(block))))
    rows = plain.where("key IS NOT NULL").groupBy("key").agg(F.collect_list(F.struct("first", "last", "phone", "born")).alias("forms"), F.array_sort(F.array_distinct(numbers)).alias("blocks"))
    return rows.orderBy("key").withColumn("id", F.monotonically_increasing_id())


def _blocked(rows: DataFrame, name: str, forms: str) -> DataFrame:
    """A row for each blocking key, with the smaller keys of the same row in `<name>_before`."""
    keys = rows.select(F.col("id").alias(name), F.col("forms").alias(forms), "blocks", F.posexplode("blocks").alias("at", "block"))
    return keys.select(name, forms, "block", F.slice("blocks", F.lit(1), F.col("at")).alias(f"{name}_before"))


def _candidates(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each registration the patterns of the accounts that share a blocking key with it.

    A pattern comes with the number of such accounts and the last of them.  Pairs are compared
    where they meet, at the smallest key they share, and counted there.  So only patterns are
    sent on, of which a registration has few, however many accounts share its keys.
    """
    pairs = _blocked(sales, "record", "forms").join(_blocked(accounts, "account", "_forms"), "block").where(~F.arrays_overlap("record_before", "account_before"))
    found = pairs.select("record", "account", _pattern().alias("pattern")).groupBy("record", "pattern").agg(F.max("account").alias("account"), F.count("*").alias("pairs"))
    return found.groupBy("record").agg(F.collect_list(F.struct("account", "pattern", "pairs")).alias("patterns"))


def link_registrations(registrations: DataFrame, customers: DataFrame, least: float = 0.5) -> DataFrame:
    """Each registration with the email of its buyer's account and the probability of that link.

    No email is given where none reaches `least`.  Emails that differ by case or surrounding
    white space are one account; it is shown by its most frequent spelling.  Serial numbers
    are not looked at.
    """
    person = F.lower(F.trim("email"))
    accounts = written(_by_key(_plain(customers, person)), "accounts")
    plain = written(_plain(registrations, F.col("receipt")), "registrations")
    sales = written(_by_key(plain), "registrations-by-receipt")
    candidates = written(_candidates(sales, accounts), "candidate-links")

    people, records = accounts.count(), plain.count()
    slot = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(max(people, 1)))
    draws = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(RANDOM)), lambda draw: slot("key", draw)))
    drawn = accounts.select(F.col("forms").alias("_forms"), slot("key").alias("slot")).hint("shuffle_hash")
    random = sales.select("forms", F.explode(draws).alias("slot")).join(drawn, "slot").select(_pattern().alias("pattern"))

    model = fit_links(candidates, random, FIELDS, records, max(people, 1))
    links = link_probability(candidates, model)
    best = links.groupBy("record").agg(F.max(F.struct("probability", "account")).alias("b")).where(F.col("b.probability") >= least).select("record", "b.*")
    best = best.join(sales.select(F.col("id").alias("record"), F.col("key").alias("receipt")), "record").join(accounts.select(F.col("id").alias("account"), F.col("key").alias("person")), "account")
    spellings = customers.where("email IS NOT NULL").groupBy(person.alias("person"), "email").agg(F.count("*").alias("n"))
    shown = spellings.groupBy("person").agg(F.max_by("email", F.struct("n", "email")).alias("email"))
    found = best.join(shown, "person").select("receipt", "email", "probability")
    return registrations.select("receipt").join(found, "receipt", "left")
