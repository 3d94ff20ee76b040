"""Detect person names from their context and shape, using regular expressions that Spark runs natively.

Capitalisation alone is not enough. A match needs an adjacent honorific, middle initial, introductory phrase, reporting
verb, or well-known given name or surname. Once detected, a name is matched everywhere in the same text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Anna Barbara Beatriz Camille Carmen Catherine Charlotte Chloé Claire Claudia
        Elena Elizabeth Emily Emma Fatima Francesca Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen
        Katarzyna Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Nathalie Olivia Patricia Petra
        Priya Rachel Sabine Sandra Sarah Sofia Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Antonio Brian Carlos Charles Christopher Daniel David Diego
        Edward François George Giovanni Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Louis
        Lucas Luis Manuel Marco Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Pedro Peter Pierre Piotr
        Rahul Richard Robert Stefan Steven Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
    (
        "Greek",
        "female",
    ): "Αικατερίνη Αναστασία Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
    ("Arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم",
    ("Arabic", "male"): "إبراهيم أحمد حسين خالد علي عمر محمد مصطفى يوسف",
}
# The most common surnames in widely spoken languages, excluding those that are also ordinary words.
SURNAMES = """Ali Anderson Chen Davis Devi Dubois Fernández García Garcia González Gupta Hernández Huang Hussain Ivanov
    Johnson Jones Khan Kim Kowalski Kumar Lee Li Liu López Martínez Müller Nguyen Nowak Okafor Patel Pérez Rodríguez
    Rossi Santos Sato Schmidt Sharma Silva Singh Smith Suzuki Tanaka Taylor Tran Wang Williams Wilson Wu Yang Yılmaz
    Zhang Zhao"""
# Names that are also ordinary words. They match only next to another part of a name.
COMMON_WORD_NAMES = """April Art August Baker Bell Bill Black Brown Cook Day Green Hall Hill Hope June King Long March Mark
    May North Page Park Price Rose Stone West White Will Wood Young"""
# Words that are often capitalised next to a name or an initial but are not part of the name.
NAME_STOP_WORDS = """A About After All Also An And Annex Appendix As Ask At Avenue Before But By Call Class Company Contact
    Dear Figure For From Group He Hello Her Hi His However If In It Later Meet My No Of On Our Part Plan Section See
    She Sir So Street Table Team Thanks That The Their Then There These They This To Today Type University Vitamin We
    When While With Yesterday You"""

FEMALE_TITLE = (
    r"(?:(?:Mrs|Ms|Mme|Mlle|Sra|Srta)\.?|Miss|Frau|Madame|Señora|Госпожа|السيدة)"
)
MALE_TITLE = r"(?:Mr\.?|Sr\.|Sir|Herrn?|Monsieur|Señor|Господин|السيد)"
HONORIFIC = rf"(?:{FEMALE_TITLE}|{MALE_TITLE}|(?:Dr|Prof)\.?)"
INTRODUCTION_CUE = (
    r"(?:[Nn]ame is|[Nn]ame:|Author:|Dear|(?:[Ss]igned|[Ww]ritten|[Pp]osted) by)"
)
REPORTING_VERB = "(?:said|says|told|wrote|asked|replied|was born)"


def _regex_alternation(words: str) -> str:
    return rf"(?:{'|'.join(words.split())})(?!\p{{L}})"


_GIVEN = _regex_alternation(" ".join(GIVEN_NAMES.values()))
_SURNAME = _regex_alternation(SURNAMES)
_CAPITALIZED = (
    rf"(?!{_regex_alternation(NAME_STOP_WORDS)})"
    + r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?+(?!\p{LC})"
)
_CASELESS = r"(?:[\p{IsHan}\p{IsHangul}]{2,4}+|[\p{IsArabic}\p{IsHebrew}\p{IsDevanagari}&&[\p{L}\p{M}]]{2,30}+)"
_INITIALS = r"(?:\p{Lu}\. ){1,3}+"
_NAME_TAIL = rf"(?: (?:{_GIVEN} |{_INITIALS})?(?:(?:van|von|der|de|da|di|bin) ){{0,2}}{_CAPITALIZED})"
_NAME_FORMS = (
    rf"(?:{HONORIFIC} ){{1,3}}+(?:(?:{_INITIALS})?{_CAPITALIZED}{_NAME_TAIL}?|{_CASELESS}(?: {_CASELESS})?)",
    rf"(?:(?={_GIVEN})|(?<={INTRODUCTION_CUE} )){_CAPITALIZED}{_NAME_TAIL}",
    rf"{_CAPITALIZED}(?: {_INITIALS}{_CAPITALIZED}| {_SURNAME}|{_NAME_TAIL}(?= {REPORTING_VERB}\b))",
    # "À" and "È" are ordinary words, and two of them in a row are rarely initials.
    rf"(?!(?:[ÀÈ]\. ){{2}})(?:\p{{Lu}}\. ){{2,3}}+{_CAPITALIZED}",
    rf"{_SURNAME}, {_GIVEN}|(?<=^|\n|; ){_CAPITALIZED}, {_GIVEN}(?! \p{{L}}\p{{L}})",
    rf"(?=\p{{Lu}}{{2}})(?iu:{_GIVEN} {_SURNAME})",
)
# The lookahead rejects most words before the long alternations are tried.
PERSON_PATTERN = (
    r"(?=(?:\p{Lu}[\p{LC}'-]{0,60}+[.,]?|السيدة?) (?:[\p{Lu}\p{Lo}]|[bdv]\w\w? ))(?<![\p{LC}\d])"
    rf"(?:{'|'.join(_NAME_FORMS)})"
)


def extract_name_words(text: Column | str) -> Column:
    """Return the distinct ``(word, role)`` structs for the person names mentioned in a text.

    The role is ``female`` or ``male`` for the first word after a gendered title, ``surname`` for the last word of a
    multi-word name, and null otherwise.
    """

    def parse_name(mention: Column) -> Column:
        stripped_name = F.regexp_replace(
            mention, rf"^(?:{HONORIFIC} )+|\p{{Lu}}\. |(?<= )\p{{Ll}}+ ", ""
        )
        words = F.split(F.regexp_replace(stripped_name, "(.+), (.+)", "$2 $1"), " ")
        gender = F.when(mention.rlike(f"^{FEMALE_TITLE} "), "female").when(
            mention.rlike(f"^{MALE_TITLE} "), "male"
        )

        def with_role(word: Column, index: Column) -> Column:
            role = F.when(index == 0, gender).when(
                index == F.size(words) - 1, "surname"
            )
            return F.struct(word.alias("word"), role.alias("role"))

        return F.transform(words, with_role)

    return F.array_distinct(
        F.flatten(
            F.transform(
                F.regexp_extract_all(text, F.lit(PERSON_PATTERN), 0), parse_name
            )
        )
    )


def names_pattern(words: Column) -> Column:
    """Build a regex that matches any of the given name words. It does not check word boundaries."""

    def build_word_pattern(word: Column) -> Column:
        after_name_part = F.concat(
            F.lit(rf"(?<=(?:{HONORIFIC}|\p{{Lu}}\.|"), any_name_word, F.lit(") )"), word
        )
        before_name_part = F.concat(
            word, F.lit(r"(?=,? (?:\p{Lu}\.|"), any_name_word, F.lit("))")
        )
        common_word_pattern = F.concat_ws("|", after_name_part, before_name_part)
        return F.when(
            word.isin(COMMON_WORD_NAMES.split()), common_word_pattern
        ).otherwise(word)

    any_name_word = F.array_join(words, "|")
    return F.array_join(
        F.transform(
            F.sort_array(F.array_distinct(words), asc=False), build_word_pattern
        ),
        "|",
    )
