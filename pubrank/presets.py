"""Default vocabularies, rates and model specifications.

Every value here is a parameter of some operator; callers may pass their own.
The lists are the store export's own conventions and must stay exactly as
written for the cleaned tables to come out right.
"""

from __future__ import annotations

from dataclasses import dataclass

# As-of date used for "days since release" and growth per day.
AS_OF_DATE = "2025-08-25"

# Placeholder text that means "missing", per source.
# Listing records: compared after trimming, ignoring case.
LISTING_MARKERS = ("\\n", "null", "unset", "<unset>", "")
# Genre rows: compared after trimming, case kept ("\N" and the two characters "\n").
GENRE_MARKERS = ("\\N", "\\n", "")
# Review records: compared after trimming and collapsing white space.
REVIEW_MARKERS = (
    "\\N", "N", "n", "", "None", "none", "nan", "NaN",
    "No user review", "No user reviews",
    "1 user reviews", "2 user reviews", "3 user reviews",
    "4 user reviews", "5 user reviews", "6 user reviews",
    "7 user reviews", "8 user reviews", "9 user reviews",
)
# Insight rows: compared exactly, text columns only.
INSIGHT_MARKERS = ("", "\\N", "0", "(none)", "none", "None", "-")
INSIGHT_TEXT_COLUMNS = ("developer", "publisher", "owners_range", "languages", "genres")
# Values a raw-text validation report counts as placeholders (compared exactly).
RAW_PLACEHOLDERS = ("\\N", "\\n", "N", "n", "null", "NULL", "None", "none", "nan", "NaN", "(none)", "-", "0")

# Boilerplate removed from language text: "languages with full audio support" in
# English, French, Dutch and Polish, and the interface / full audio / subtitles clauses.
LANGUAGE_NOISE_PATTERNS = (
    r"(?iU)\blanguages?\s+with\s+full\s+audio\s+support\b",
    r"(?iU)\blangues?\s+avec\s+support\s+audio\s+complet\b",
    r"(?iU)\btalen\s+met\s+volledige\s+audio-ondersteuning\b",
    r"(?iU)\bj[eę]zyki?\s+z\s+pe[łl]nym\s+wsparciem\s+audio\b",
    r"(?iU)\binterface\s*:\s*[^,;]+",
    r"(?iU)\bfull\s*audio\s*:\s*[^,;]+",
    r"(?iU)\bsubtitles?\s*:\s*[^,;]+",
)

# Canonical language names, in match order: the first pattern found anywhere in a
# token (any case) names it.
LANGUAGE_RULES = (
    ("Spanish - Spain", r"spanish\s*-\s*spain|espagnol\s*-\s*espagne|español\s*-\s*españa|espanol\s*-\s*espana|spaans\s*-\s*spanje|hiszpa(?:ński|nski)\s*-\s*hiszpania"),
    ("Portuguese - Brazil", r"portuguese\s*-\s*brazil|portugu[eê]s\s*-\s*brasil|portugais\s*du\s*br[ée]sil|portugalski\s*brazylijski"),
    ("Portuguese - Portugal", r"portuguese\s*-\s*portugal|portugu[eê]s\s*-\s*portugal|portugais\s*-\s*portugal"),
    ("Chinese - Simplified", r"simplified\s*chinese|chinois\s*simplifi[é]|chino\s*simplificado|chinees\s*\(vereenvoudigd\)|chi(?:ń|n)ski\s*uproszczony"),
    ("Chinese - Traditional", r"traditional\s*chinese|chinois\s*traditionnel|chino\s*tradicional|traditioneel\s*chinees|chi(?:ń|n)ski\s*tradycyjny"),
    ("English", r"english|anglais|ingl[ée]s|ingles|englisch|inglese|angielski|engelsk|engels|ingilizce"),
    ("French", r"french|fran[çc]ais|francais|fransk|frans|francuski|francese"),
    ("German", r"german|allemand|deutsch|duits|niem(?:ie)?cki|tysk|deutsc?h"),
    ("Italian", r"italian|italien|italiano|italiaans|w(?:ł|l)oski|italiens?k?"),
    ("Spanish", r"spanish|espagnol|espa[ñn]ol|spanisch|spaans|hiszpa(?:ński|nski)"),
    ("Portuguese", r"portuguese|portugu[eê]s|portugais|portugalski"),
    ("Russian", r"russian|russe|ruso|russo|rosyjski|russisch"),
    ("Polish", r"polish|polonais|polaco|polski|polnisch|polsk"),
    ("Japanese", r"japanese|japonais|japon[ée]s|japans|japo(?:ński|nski)"),
    ("Korean", r"korean|cor[ée]en|coreano|korean(?:sk)?|korea(?:ński|nski)"),
    ("Dutch", r"dutch|n[ée]erlandais|holl[aä]ndisch|nederlands"),
    ("Czech", r"czech|tch[eè]que|checo|tschechisch|czeski"),
)
# Leftovers of stripped markup that are not languages (compared lower-cased).
LANGUAGE_TAG_RESIDUE = ("br", "amp", "lt", "gt", "strong", "/strong", "b", "/b", "i", "/i", "u", "/u")

# Canonical English genres and the spellings (whole token, any case) that name them.
GENRE_RULES = (
    ("Action", r"action|acción|azione|aktion|ação|akcja|экшен|动作"),
    ("Adventure", r"adventure|aventura|avventura|abenteuer|приключен(?:ие|ия)|冒险"),
    ("RPG", r"rpg|role[- ]?playing|jeu\s*de\s*rôle|juego\s*de\s*rol|gioco\s*di\s*ruolo|rollenspiel|ролев(?:ая|ые)|角色扮演"),
    ("Strategy", r"strategy|estrategia|strategie|strategia|стратег(?:ия|ии)|策略"),
    ("Simulation", r"simulation|simulaci[oó]n|simulazione|симулятор|模拟"),
    ("Casual", r"casual|décontracté|ocasional|casuale|gelegentlich|казуальн(?:ая|ые)|休闲"),
    ("Sports", r"sports?|deportes?|sport|sportivi|спорт|体育"),
    ("Racing", r"racing|carreras|rennen|corse|гонки|赛车"),
    ("Indie", r"indie|indépendant|independiente|indipendente|инди|独立"),
    ("Shooter", r"shooter|fps|tps|tir|disparos|sparatutto|sch(?:ü|u)tzer|шутер|射击"),
    ("Horror", r"horror|terror|horreur|orrore|ужасы|恐怖"),
    ("Survival", r"survival|supervivencia|survie|sopravvivenza|überleben|выживание|生存"),
    ("Platformer", r"platform(?:er)?|plataformas|plate[- ]?forme|plattform|платформер|平台"),
    ("Puzzle", r"puzzle|puzle|casse[- ]?t(?:e|ê)te|rompicapo|rätsel|головоломка|益智"),
)

# English store-feature labels and their exact spellings in the exports.
CATEGORY_SYNONYMS = (
    ("Family Sharing", ("Family Sharing", "Familienbibliothek", "Семейный доступ", "Partage familial", "Compartilhamento em família")),
    ("Multi-player", ("Multi-player", "Mehrspieler", "Для нескольких игроков", "Multijoueur", "Multijogador")),
    ("Single-player", ("Single-player", "Um Spieler", "Для одного игрока", "Solo", "Um jogador")),
    ("Co-op", ("Co-op", "Кооператив", "Coopération", "Cooperação")),
    ("Steam Cloud", ("Steam Cloud", "Облако Steam", "Cloud Steam")),
    ("Steam Achievements", ("Steam Achievements", "Достижения Steam", "Succès Steam", "Conquistas Steam")),
    ("Remote Play Together", ("Remote Play Together", "Совместная игра удаленно", "Remote Play sur tablette", "Remote Play na TV")),
    ("Valve Anti-Cheat enabled", ("Valve Anti-Cheat enabled", "Включён античит Valve", "Valve Anti-Cheat integriert")),
    ("Stats", ("Stats", "Статистика", "Statistiques")),
    ("Steam Trading Cards", ("Steam Trading Cards", "Коллекционные карточки Steam", "Cartes à échanger Steam")),
)

# Review lexicons, in priority order (ties go to the earlier one).
REVIEW_LEXICONS = (
    ("Quality & Evaluation", ("amazing", "beautiful", "brilliant", "excellent", "fantastic", "good",
                              "great", "perfect", "polished", "solid", "superb", "wonderful")),
    ("Emotions & Feelings", ("addictive", "awesome", "engaging", "enjoy", "enjoyed", "exciting",
                             "fun", "happy", "immersive", "love", "relaxing", "satisfying")),
    ("Bug / Technical", ("bug", "bugs", "buggy", "crash", "crashes", "freezes", "glitch", "glitches",
                         "issue", "issues", "lag", "laggy", "problem", "problems")),
)
NO_FLAG = "none"

# Euros per unit of each listing currency; any other code converts at 0.
EUR_RATES = {
    "AUD": 0.55, "BRL": 0.17, "CNY": 0.12, "EUR": 1.0, "GBP": 1.17, "IDR": 0.000056,
    "ILS": 0.23, "MXN": 0.05, "PLN": 0.22, "RUB": 0.011, "SGD": 0.62, "USD": 0.85,
}

# Legal-form and trade words ignored when fingerprinting company names.
COMPANY_SUFFIXES = (
    "ab", "bv", "co", "company", "corp", "corporation", "entertainment", "game", "games",
    "gmbh", "inc", "interactive", "kg", "limited", "llc", "ltd", "oy", "plc", "sa", "sas",
    "soft", "software", "srl", "studio", "studios",
)
UNKNOWN_COMPANY = "Unknown"


@dataclass(frozen=True)
class ModelSpec:
    """One publisher segmentation: three features, their score weights, k and vote weight."""

    name: str
    features: tuple[str, str, str]
    weights: tuple[float, float, float]
    k: int
    vote_weight: float


# The five segmentations of the consensus ranking.
MODELS = (
    ModelSpec("model1", ("revenue_proxy", "owners_avg", "price_in_eur"), (0.5, 0.4, -0.1), 4, 0.40),
    ModelSpec("model2", ("positive_score", "total", "positive"), (0.5, 0.5, 0.0), 4, 0.15),
    ModelSpec("model3", ("active_engagement_score", "concurrent_users_yesterday", "owners_avg"), (0.5, 0.3, 0.2), 4, 0.30),
    ModelSpec("model4", ("growth_potential", "concurrent_users_yesterday", "owners_avg"), (0.6, 0.3, 0.1), 3, 0.15),
    ModelSpec("model5", ("num_developers", "num_languages", "num_games"), (-0.4, -0.3, 0.3), 3, 0.10),
)



@dataclass(frozen=True)
class OwnModel:
    """A segmentation by the caller's settings: publisher features with their score weights, the number of
    segments, how many of the best count, and the weight of its vote."""

    name: str
    weights: dict[str, float]
    k: int
    best: int = 1
    vote_weight: float = 1.0


# An example of own models: one for revenue at low prices, one for reach.
OWN_MODELS = (
    OwnModel("a", {"revenue_proxy": 0.6, "price_in_eur": -0.4}, k=4, best=2, vote_weight=0.5),
    OwnModel("b", {"owners_avg": 0.5, "concurrent_users_yesterday": 0.5}, k=3),
)

# (column, aggregate per publisher, score weight) of a segmentation by the user's own settings.
SEGMENT_FEATURES = (("revenue_proxy", "sum", 0.5), ("owners_avg", "max", 0.4), ("price_in_eur", "median", -0.1))

# The twelve per-publisher features rolled up from the catalog, in report order.
PUBLISHER_FEATURES = (
    "revenue_proxy", "owners_avg", "price_in_eur", "positive_score", "total", "positive",
    "active_engagement_score", "concurrent_users_yesterday", "growth_potential",
    "num_developers", "num_languages", "num_games",
)
# Portfolio risk factors (the risk model's features).
RISK_FACTORS = ("num_developers", "num_languages", "num_games")

# Report sizes.
RANKING_SIZE = 100
PROFILE_SIZE = 20
# KPIs averaged in the top-publisher profile.
PROFILE_KPIS = (
    "recommendations", "price_in_eur", "owners_avg", "revenue_proxy", "positive", "total",
    "positive_score", "concurrent_users_yesterday", "active_engagement_score", "growth_potential",
    "num_developers", "num_languages",
)
# Standout thresholds on mean recommendations and mean growth potential.
STANDOUT_RECOMMENDATIONS = 20000.0
STANDOUT_GROWTH = 5000.0

# Scenario and candidate counts.
N_SCENARIOS = 200
SCENARIO_SHIFT = 0.05
N_CANDIDATES = 5000
