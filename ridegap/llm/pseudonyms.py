"""Replace personal data by keyed surrogates of the same type, script and format.

Entities are found by pattern; people by a listed given name or a title, and then by each of
their names alone anywhere in the same document. Each distinct one gets a surrogate drawn from a keyed hash of
its letters and digits, so every mention of an entity gets the same surrogate in its own
punctuation and case. Surrogates that equal one another or a real entity are drawn again
until none does. All work is done by Spark's own functions; distinct entities move, not
their mentions' texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.session import materialize

# Given names by gender and script. A name is replaced by another of its own list.
GIVEN_NAMES = {
    "female": (
        "Agnes", "Aisha", "Alice", "Alicia", "Amanda", "Amelia", "Amy", "Andrea", "Angela", "Anita", "Anna", "Anne", "Antonia", "Barbara",
        "Beatrice", "Birgit", "Brigitte", "Camille", "Carla", "Carmen", "Caroline", "Catherine", "Céline", "Charlotte", "Chloé", "Christina",
        "Christine", "Claire", "Claudia", "Cristina", "Daniela", "Deborah", "Diana", "Elena", "Elizabeth", "Emily", "Emma", "Eva", "Fatima",
        "Francesca", "Gabriele", "Giulia", "Hannah", "Heike", "Helen", "Helga", "Ingrid", "Isabel", "Isabelle", "Jana", "Jane", "Janet", "Jennifer",
        "Jessica", "Johanna", "Julia", "Julie", "Karen", "Katharina", "Kathrin", "Kimberly", "Laura", "Lena", "Linda", "Lisa", "Louise", "Lucía",
        "Lucy", "Manon", "Margaret", "Maria", "María", "Marie", "Marta", "Martina", "Mary", "Melissa", "Michelle", "Monica", "Monika", "Nancy",
        "Natalie", "Nathalie", "Nicole", "Nina", "Olivia", "Pamela", "Patricia", "Paula", "Petra", "Pilar", "Priya", "Rachel", "Rebecca", "Renate",
        "Rosa", "Ruth", "Sabine", "Samantha", "Sandra", "Sara", "Sarah", "Silvia", "Simone", "Sofia", "Sophia", "Sophie", "Stefanie", "Stephanie",
        "Susan", "Susanne", "Sylvie", "Teresa", "Theresa", "Ursula", "Valentina", "Valérie", "Vanessa", "Victoria", "Yasmin",
    ),
    "male": (
        "Abdul", "Adam", "Ahmed", "Alan", "Albert", "Alberto", "Alejandro", "Alexander", "Alexandre", "Ali", "Andreas", "Andrew", "Anthony",
        "Antoine", "Antonio", "Arthur", "Benjamin", "Bernd", "Brian", "Bruno", "Carlos", "Charles", "Christian", "Christopher", "Daniel", "David",
        "Dennis", "Diego", "Dieter", "Donald", "Edward", "Eric", "Felix", "Fernando", "Florian", "François", "Frank", "Franz", "Frédéric", "Gary",
        "George", "Gerald", "Giovanni", "Giuseppe", "Gregory", "Guillaume", "Günter", "Hans", "Hassan", "Heinrich", "Helmut", "Henri", "Henry",
        "Ibrahim", "Jack", "Jacob", "Jacques", "James", "Jason", "Javier", "Jean", "Jeffrey", "Jens", "Joachim", "Johannes", "John", "Jonathan",
        "Jorge", "José", "Joseph", "Joshua", "Juan", "Jürgen", "Karl", "Kevin", "Klaus", "Larry", "Lars", "Laurent", "Leon", "Louis", "Luca",
        "Lucas", "Luis", "Lukas", "Manuel", "Marco", "Marcus", "Mario", "Markus", "Martin", "Matthew", "Matthias", "Max", "Michael", "Michel",
        "Miguel", "Mohamed", "Mohammed", "Muhammad", "Nicholas", "Nicolas", "Oliver", "Olivier", "Omar", "Pablo", "Pascal", "Patrick", "Paul",
        "Pedro", "Peter", "Philip", "Philippe", "Pierre", "Rafael", "Rainer", "Ralf", "Raymond", "Richard", "Robert", "Roberto", "Ronald", "Ryan",
        "Samuel", "Scott", "Sebastian", "Sergio", "Simon", "Stefan", "Stephen", "Steven", "Sven", "Thomas", "Timothy", "Tobias", "Uwe", "Victor",
        "Vincent", "Walter", "William", "Wolfgang", "Yusuf",
    ),
    "female_cyrillic": (
        "Александра", "Алина", "Анастасия", "Анна", "Вера", "Виктория", "Галина", "Дарья", "Екатерина", "Елена", "Ирина", "Ксения", "Людмила",
        "Марина", "Мария", "Наталья", "Нина", "Ольга", "Светлана", "Татьяна", "Юлия",
    ),
    "male_cyrillic": (
        "Александр", "Алексей", "Андрей", "Антон", "Борис", "Владимир", "Виктор", "Дмитрий", "Евгений", "Иван", "Игорь", "Константин", "Максим",
        "Михаил", "Николай", "Олег", "Павел", "Пётр", "Роман", "Сергей", "Юрий",
    ),
}
TITLES = (
    "Mr", "Mrs", "Ms", "Miss", "Mx", "Sir", "Dame", "Dr", "Prof", "Professor", "Herr", "Herrn", "Frau", "Doktor", "Monsieur", "Madame", "Mademoiselle",
    "Mme", "Mlle", "Señor", "Señora", "Señorita", "Sr", "Sra", "Srta", "Don", "Doña", "Signor", "Signora", "Господин", "Госпожа",
)
ALL_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names)
SURNAME = r"(?:\p{Lu}\p{Ll}+)+"
# Names of several words: initials and particles may stand between them, and two may follow the first.
FULL_SURNAME = rf"(?:\p{{L}}['’])?{SURNAME}(?:-{SURNAME})*"
BETWEEN = r"(?: (?:\p{Lu}\.?|von|van|der|den|de|del|della|di|da|dos|la|le|zu|bin|ibn|al|el)(?= )){0,3} "
PERSON = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:(?:{'|'.join(TITLES)})\.?(?= ))(?: (?:{'|'.join(TITLES)})\.?(?= ))*|(?:{ALL_GIVEN})(?:-{SURNAME})?)(?:{BETWEEN}{FULL_SURNAME}){{1,3}}"
NAME = rf"(?<!\p{{L}}){SURNAME}(?!\p{{L}})"

# National and international groupings of phone numbers.
PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}",
    r"(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?|[08]?[ -]?\(\d{3,5}\)|0\d{1,4})[ /-]?\d{3}[ -]\d{2}[ -]\d{2}",
    r"(?:\+\d{1,3}[ .-]?(?:\(0\)[ ]?)?\d{1,2}(?:[ .-]\d{2}){3,4}|0\d(?:[ .-]\d{2}){4})",
    r"(?:(?:\+|00)\d{1,3}[ .-]?(?:\(0\)[ ]?)?\(?\d{1,5}\)?[ ./-]|\(\d{2,5}\)[ ]?|0\d{1,4}[ /-])\d{5,9}(?:-\d{1,4})?",
    r"\+\d{8,15}",
)
# What stands between a word such as "token" and the value in quotes.
ASSIGNED = r"\w{0,10}[\"']?\s{0,3}[:=]\s{0,3}[\"']"

# Kind -> pattern. Each begins with a cheap test of one character, as most places hold no entity.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<![\d.,])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?<![\d.])(?:{'|'.join(PHONES)})(?!\d)",
    "secret": rf"(?<=[\"'])(?:(?<=(?i:token|key){ASSIGNED})(?=[^\"'\s]*\d)|(?<=(?i:secret|password|passwd|pwd){ASSIGNED}))[!-~&&[^\"']]{{8,}}+(?=[\"'])",
}
CAPITAL = "|".join(PATTERNS[k] for k in ("access_key", "iban"))
NUMBER = "|".join(PATTERNS[k] for k in ("ip", "card", "social", "phone"))
ENTITY = rf"{PATTERNS['secret']}|{PATTERNS['email']}|(?=\p{{Lu}})(?<!\p{{L}})(?:{CAPITAL})|(?=[\d+(])(?:{NUMBER})"
# Entities and all words that may be a name found elsewhere in the text.
MENTION = rf"{ENTITY}|(?=\p{{Lu}})(?<!\p{{L}})\p{{L}}{{2,}}+"
KEPT_START = {"access_key": 4, "iban": 2, "card": 1}
# Leading digits of phone surrogates, a space where one is drawn. No country has the code 999, and numbers
# 555-01xx are kept for fiction. Other national numbers have no such range in common.
UNASSIGNED_COUNTRY, FICTIONAL_NUMBER = "999", "   55501"
# Draws in an entity's own length; each later one is a character longer, so free surrogates never run out.
SAME_LENGTH_DRAWS = 3


def entity_kind(entity: Column) -> Column:
    """Which pattern a found entity fits; a capitalised word is a given name or else a surname, the rest secrets."""
    kind = F.when(entity.isin([n for names in GIVEN_NAMES.values() for n in names]), "given")
    for name in ("email", "access_key", "iban", "ip", "card", "social", "phone"):
        kind = kind.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.when(entity.rlike(f"^{SURNAME}$"), "surname").otherwise("secret")


def canonical(entity: Column) -> Column:
    """An entity's letters and digits in lower case; addresses keep their marks."""
    plain = F.lower(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))
    return F.when(entity.rlike("[@.]"), F.lower(entity)).otherwise(plain)


def surrogate(entity: Column, kind: Column, core: Column, attempt: Column, key: str) -> Column:
    """The replacement drawn for an entity; each attempt draws another, late ones from a larger space.

    The time taken grows in proportion to the entity's length.
    """
    seed = F.concat_ws("\x00", F.lit(key), kind, core, attempt.cast("string"))
    stream = F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("+")), 512))
    hexadecimal = (kind == "secret") & core.rlike("^[0-9a-f]+$")
    # As the one item of an array, what each letter needs is worked out once, not for each letter.
    once = F.array(F.struct(stream.alias("stream"), hexadecimal.alias("hexadecimal")))
    return F.get(F.transform(once, lambda x: _drawn(entity, kind, attempt, key, x["stream"], x["hexadecimal"])), F.lit(0))


def _drawn(entity: Column, kind: Column, attempt: Column, key: str, stream: Column, hexadecimal: Column) -> Column:
    def draw(place: Column, n: int | Column) -> Column:
        """A number below ``n`` for each letter or digit of the entity."""
        return F.conv(F.substring(stream, F.pmod(place * 4, F.lit(252)) + 1, F.lit(4)), 16, 10).cast("int") % n

    def letter(c: Column, place: Column) -> Column:
        def of(first: str, n: int | Column) -> Column:
            code = draw(place, n) + ord(first)
            # A code point as text, in any script.
            return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")

        latin = F.when(hexadecimal, 6).otherwise(26)
        return (
            F.when(c.rlike("[0-9]"), of("0", 10))
            .when(c.rlike(r"[а-яё]"), of("а", 32))
            .when(c.rlike(r"[А-ЯЁ]"), of("А", 32))
            .when(c.rlike(r"[α-ω]"), of("α", 17))
            .when(c.rlike(r"[Α-Ω]"), of("Α", 17))
            .when(c.rlike(r"\p{Lu}"), of("A", latin))
            .when(c.rlike(r"\p{L}"), of("a", latin))
            .otherwise(c)
        )

    kept = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for kv in KEPT_START.items() for x in kv)), kind), F.lit(0))
    ten_digits = (kind == "phone") & F.regexp_replace(entity, r"\D", "").rlike(r"^[2-9]\d{9}$")
    fixed = F.when((kind == "phone") & entity.startswith("+"), UNASSIGNED_COUNTRY).when(ten_digits, FICTIONAL_NUMBER).otherwise("")
    local = F.when(kind == "email", F.substring_index(entity, "@", 1)).otherwise(entity)
    last = F.regexp_extract(local, r"([\p{L}0-9])[^\p{L}0-9]*$", 1)
    local = F.concat(local, F.repeat(F.when(last == "", "a").otherwise(last), F.greatest(attempt - (SAME_LENGTH_DRAWS - 1), F.lit(0))))
    characters = F.transform(F.split(local, ""), lambda c, i: F.struct(i.alias("i"), c.alias("c")))

    def replaced(c: Column, place: Column) -> Column:
        reserved = F.substring(fixed, place + 1, F.lit(1))
        return F.when(F.trim(reserved) != "", reserved).otherwise(letter(c, place + 1))

    # Letters and digits are numbered among themselves, so that punctuation changes no draw.
    drawn = F.transform(
        F.filter(characters, lambda x: x["c"].rlike(r"[\p{L}\p{N}]")),
        lambda x, place: F.struct(x["i"].alias("i"), F.when(x["i"] < kept, x["c"]).otherwise(replaced(x["c"], place)).alias("c")),
    )
    between = F.filter(characters, lambda x: ~x["c"].rlike(r"[\p{L}\p{N}]"))
    same_shape = F.array_join(F.transform(F.sort_array(F.concat(drawn, between)), lambda x: x["c"]), "")
    # Domains reserved for examples, and addresses of private networks, reach nobody.
    address = F.concat(same_shape, F.lit("@mail"), draw(F.lit(61), 100).cast("string"), F.lit(".example.org"))
    private = F.concat_ws(".", F.lit("10"), *(draw(F.lit(p), 256).cast("string") for p in (50, 51, 52)))
    # Private networks have 16 million addresses; the long ones reserved for examples do not run out.
    long_address = F.concat_ws(":", F.lit("2001:0db8"), *(F.substring(stream, 4 * p + 1, 4) for p in range(6)))
    private = F.when(attempt < SAME_LENGTH_DRAWS, private).otherwise(long_address)
    chosen = F.when(kind == "email", address).when(kind == "ip", private).when(kind == "given", _other_given(entity, key))
    return chosen.when(kind == "card", _with_check_digit(same_shape)).otherwise(same_shape)


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit is the check digit (Luhn) of those before it."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))).otherwise(d.cast("int")))
    total = F.aggregate(F.slice(doubled, 2, 40), F.lit(0), lambda a, d: a + d)
    return F.concat(F.regexp_replace(number, r"\d$", ""), F.pmod(-total, F.lit(10)).cast("string"))


def _other_given(entity: Column, key: str) -> Column:
    """Another name of the same list: a keyed step along it, so different names stay different."""
    chosen = F.lit(None).cast("string")
    for group, names in GIVEN_NAMES.items():
        step = F.pmod(F.xxhash64(F.lit(f"{key}\x00{group}")), F.lit(len(names) - 1)) + 1
        listed = F.array(*map(F.lit, names))
        at = F.pmod(F.array_position(listed, entity) - 1 + step, F.lit(len(names))).cast("int") + 1
        chosen = F.when(entity.isin(*names), F.element_at(listed, at)).otherwise(chosen)
    return chosen


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate`` for distinct entities, without clashes.

    Entities with the same letters and digits count as one. Of several that draw the same
    surrogate the first keeps it; the others, and any that drew a real entity, draw again.
    """
    kind = entity_kind(F.col("entity"))
    named = materialize(entities.select("entity", kind.alias("kind"), canonical(F.col("entity")).alias("core")))
    cores = named.groupBy("kind", "core").agg(F.min("entity").alias("entity"))
    drawn = surrogate(F.col("entity"), F.col("kind"), F.col("core"), F.col("attempt"), key)
    draws = materialize(cores.withColumn("attempt", F.lit(0)).withColumn("drawn", canonical(drawn)))
    while True:
        free = draws.where("kind <> 'given'")  # given names step along their list and never clash
        first = free.groupBy("kind", "drawn").agg(F.min("core").alias("first"), F.count("*").alias("n"))
        clashes = free.join(first.where("n > 1"), ["kind", "drawn"]).where("core <> first").select("kind", "core")
        real = cores.select("kind", F.col("core").alias("drawn"))
        clashes = materialize(clashes.union(free.join(real, ["kind", "drawn"]).select("kind", "core")).distinct())
        if clashes.isEmpty():
            break
        again = draws.join(clashes.withColumn("clash", F.lit(1)), ["kind", "core"], "left")
        again = again.withColumn("attempt", F.col("attempt") + F.coalesce("clash", F.lit(0)))
        draws = materialize(again.select("kind", "core", "entity", "attempt", canonical(drawn).alias("drawn")))
    chosen = draws.select("kind", "core", "attempt")
    return named.join(chosen, ["kind", "core"]).select("entity", drawn.alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, entities``: each whole text with surrogates, and how many it has.

    One row per input row. Null texts stay null with no entities; texts without personal
    data stay as they are. The same key gives the same surrogates over the same corpus.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    persons = F.array_join(F.regexp_extract_all("text", F.lit(PERSON), F.lit(0)), " ")
    names = F.array_except(F.regexp_extract_all(persons, F.lit(NAME), F.lit(0)), F.array(*map(F.lit, TITLES)))
    found = F.array_union(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)), names)
    # The text's hash keeps apart documents that share an id or have none.
    rows = rows.withColumn("hash", F.xxhash64("text"))
    mentions = materialize(rows.select("doc_id", "hash", F.explode(found).alias("entity")).distinct())
    surrogates = materialize(draw_surrogates(mentions.select("entity").distinct(), key))
    by_document = (
        mentions.join(surrogates, "entity")
        .groupBy("doc_id", "hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("chosen"))
        .withColumnsRenamed({"doc_id": "id", "hash": "id_hash"})
    )
    joined = rows.join(by_document, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("id_hash")), "left")

    def replacement(e: Column) -> Column:
        """A mention's surrogate; names may also stand in capitals. Null for other words."""
        in_capitals = F.when(e.rlike(r"^\p{Lu}+$"), F.upper(F.element_at("chosen", F.initcap(e))))
        return F.coalesce(F.element_at("chosen", e), in_capitals)

    mentioned = F.regexp_extract_all("text", F.lit(MENTION), F.lit(0))
    swaps = F.transform(mentioned, lambda e: F.struct(e.alias("old"), replacement(e).alias("new")))
    swapped = joined.select("doc_id", "text", F.when(F.col("chosen").isNotNull(), swaps).alias("swaps"))
    between = F.split("text", MENTION, -1)
    filled = F.zip_with(between, "swaps", lambda t, s: F.concat(t, F.coalesce(s["new"], s["old"], F.lit(""))))
    text = F.when(F.col("swaps").isNull(), F.col("text")).otherwise(F.array_join(filled, ""))
    count = F.size(F.filter("swaps", lambda s: s["new"].isNotNull()))
    return swapped.select("doc_id", text.alias("text"), F.when(F.col("swaps").isNull(), 0).otherwise(count).alias("entities"))
