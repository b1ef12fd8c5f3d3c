"""Word lists and character sets for PII detection and surrogate generation."""

from typing import NamedTuple

FEMALE, MALE = "female", "male"

# Common given names by script and gender. This is only a seed list; other names are learned from the corpus.
GIVEN_NAMES = {
    (
        "Latin",
        FEMALE,
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia Patricia Priya
        Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        MALE,
    ): """Ahmed Antonio Carlos Charles Daniel David Diego François George Hans Henry Jacques James Javier
        John José Joseph Juan Jürgen Klaus Louis Lukas Manuel Matthew Michael Mohammed Paul Peter Pierre Richard Robert
        Stefan Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        FEMALE,
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        MALE,
    ): "Ανδρέας Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}

# Honorifics by gender. The `None` group is gender-neutral.
TITLES = {
    FEMALE: """Frau Lady Madame Miss Mlle Mme Mrs Mrs. MRS. Ms Ms. Señora Signora Sra. Госпожа госпожа Κυρία
        κυρία""".split(),
    MALE: "Herr Herrn Monsieur Mr Mr. MR. Señor Signor Sir Sr. Господин господин Κύριος κύριος".split(),
    None: "Dr Dr. DR. Mx Mx. Prof Prof.".split(),
}

# The next word is a given name after a greeting and a family name after a job title, unless it is a common word.
GREETINGS = (
    "Bonjour Cher Chère Dear Hallo Hello Hey Hi Hola Liebe Lieber Thanks".split()
)
GREETINGS += ["Her name is", "His name is", "My name is", "my name is"]
JOB_TITLES = "Captain Chancellor Detective Doctor Governor Mayor Minister Officer President Professor Senator".split()

# Lowercase particles that occur inside names. These are not replaced.
PARTICLES = [
    *"al bin da de del della di dos du ibn van von".split(),
    "de la",
    "de los",
    "van de",
    "van den",
    "van der",
]

# Words that are often capitalized next to a name without being part of it.
SENTENCE_STARTERS = """After Also Although And As At Because Before But By For From However If In Of On Or Please
    Since That The Then This To Today When While With Yesterday Der Die Les
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February September October November December
    Esq II III Jr MD PhD Sr""".split()

# Words that mark a capitalized run as an organization, location or other non-person entity.
NON_PERSON_WORDS = """Academy Act Agency Agreement Airport Association Avenue Bank Center Centre City College Commission
    Committee Commons Company Consortium Corp Corporation Council County Department Foundation GmbH Group Hospital Hotel
    Inc Institute International Island Kingdom Laboratory Library Licence License LLC Ltd Ministry Museum National
    Nations Office Organization Project Republic River Road School Society Software States Station Street Studio Systems
    Technologies Times Union University Version World""".split()

# Context keywords: a date is PII only after a birth keyword, and a plain number only after a record keyword.
BIRTH_KEYWORDS = [
    "born",
    "born on",
    "born on the",
    "birth",
    "birthdate",
    "birth date",
    "birthday",
    "DOB",
    "D.O.B.",
]
BIRTH_KEYWORDS += ["geb.", "geboren am", "Geburtsdatum", "né le", "née le", "naissance"]
BIRTH_KEYWORDS += ["nacida el", "nacido el", "nació el", "nacimiento"]
RECORD_KEYWORDS = [
    "passport",
    "driver's license",
    "driving licence",
    "national insurance",
    "medical record",
    "account",
]
RECORD_KEYWORDS += [
    "customer ID",
    "employee ID",
    "national ID",
    "patient ID",
    "tax ID",
    "MRN",
]
RECORD_KEYWORDS += ["Reisepass", "Personalausweis", "passeport", "pasaporte", "DNI"]

# Month names by language, in calendar order.
MONTHS = {
    "English": "January February March April May June July August September October November December".split(),
    "English, short": "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(),
    "French": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "German": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split(),
    "Spanish": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
}

# Suffixes used to classify a given name as female when it is not in `GIVEN_NAMES`.
FEMALE_ENDING_PATTERN = "(?:a|ah|ie|ine|elle|ette|lyn|[ая]|[αάηή])$"

# Suffixes for generated given names, by script and gender.
GIVEN_NAME_ENDINGS = {
    ("Latin", FEMALE): ["a", "ia", "ina", "ella", "ita"],
    ("Latin", MALE): ["o", "an", "us", "or", "im"],
    ("Cyrillic", FEMALE): ["а", "ия", "ана", "ета", "иса"],
    ("Cyrillic", MALE): ["ий", "ей", "ор", "им", "ан"],
    ("Greek", FEMALE): ["α", "ία", "ίνα", "ούλα", "ίτσα"],
    ("Greek", MALE): ["ας", "ων", "ιος", "ίας", "έας"],
}

# Uppercase letters of each script. Initials are permuted within their own alphabet.
UPPERCASE_ALPHABETS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)

# Gendered suffixes of Russian and Greek family names. Surrogates preserve them.
GENDERED_ENDING_PATTERN = "(?:[ое]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηή]ς?)$"

# Lowercase letters for generating words. The consonants are chosen so that they cannot form a gendered suffix.
VOWELS = {"Latin": "aeiou", "Cyrillic": "аеиоу", "Greek": "αειο"}
CONSONANTS = {
    "Latin": "bcdfghklmnprstvwz",
    "Cyrillic": "бгдзклмпрстфхш",
    "Greek": "βγδζθκλμνπρτφχ",
}


class NamingConvention(NamedTuple):
    """Personal name conventions for a caseless script covering the Unicode range `first` to `last`.

    `given` maps each gender to characters typical of its given names. `grammatical` lists function-word
    characters that are excluded from names, and `addresses` lists honorifics by gender.
    """

    first: str
    last: str
    is_spaced: bool
    families: str
    given: dict[str, str]
    grammatical: str
    addresses: dict[str | None, list[str]]
    introductions: list[str]


CHINESE = NamingConvention(
    first="一",
    last="龥",
    is_spaced=False,
    families="王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩邓冯曹彭肖董潘袁蔡蒋杜苏魏吕丁沈姚卢姜崔谭",
    given={
        FEMALE: "芳娜敏静丽艳娟霞秀玲婷雪慧莉萍颖琳倩",
        MALE: "伟强磊军勇杰涛超刚辉鹏斌浩凯健俊峰龙",
    },
    grammatical="的了是和与在位个这那们我你他她说",
    addresses={
        FEMALE: ["女士", "小姐", "太太"],
        MALE: ["先生"],
        None: ["教授", "博士"],
    },
    introductions=["姓名", "我叫", "名叫", "名字是", "联系人"],
)
KOREAN = NamingConvention(
    first="가",
    last="힣",
    is_spaced=True,
    families="김이박최정강조윤장임한오서신권황안송전홍",
    given={FEMALE: "미희숙은혜연아린나예", MALE: "준호훈철석혁태동재욱"},
    grammatical="는를을에",
    addresses={FEMALE: ["여사"], MALE: [], None: ["씨", "님", "선생님", "교수님"]},
    introductions=["성명:", "이름:", "제 이름은"],
)
CASELESS_CONVENTIONS = (CHINESE, KOREAN)
