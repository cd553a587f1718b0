"""Default lexicon for French cafe and shop labels. Each fleet should supply its own table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OTHER_CATEGORY = "other"

# Common words and phrases in singular form. Entries that contain an accent are accent-sensitive.
PHRASES_BY_CATEGORY = {
    "hot drinks": "allonge, americano, cafe, camomille, cappuccino, chai, chocolat chaud, deca, "
    "espresso, expresso, infusion, latte, macchiato, moka, ristretto, rooibos, thé, the a la, "
    "the menthe, the noir, the vert, tisane, verveine, شاي, قهوة, 抹茶ラテ",
    "cold drinks": "cafe frappe, cafe glace, citronnade, coca, cola, diabolo, eau, frappe, "
    "granite, ice tea, jus, kombucha, limonade, milkshake, nectar, orange pressee, orangeade, "
    "orangina, sirop, smoothie, soda, the glace, tonic",
    "alcoholic drinks": "aperitif, biere, calvados, champagne, cidre, cocktail, cognac, digestif, "
    "gin, kir, liqueur, mojito, pastis, pinte, porto, pression, rhum, sangria, spritz, verre, vin, "
    "vodka, whisky",
    "meals": "assiette, blanquette, boeuf, burger, cassoulet, choucroute, couscous, croque, dej, "
    "entrecote, formule, gratin, huitre, kebab, lasagne, menu, moule, omelette, paella, panini, "
    "pate, pizza, planche, plat, poisson, poulet, quiche, ravioli, risotto, salade, sandwich, "
    "saumon, soupe, spaghetti, steak, sushi, taco, tajine, tartare, wrap",
    "snacks and sides": "bretzel, cacahuete, chantilly, chip, frite, ketchup, mayonnaise, nacho, "
    "olive, pop corn, sauce, tapa, tapenade",
    "bakery": "bagel, baguette, beignet, brioche, chausson, chouquette, croissant, ficelle, "
    "fougasse, galette, pain, tartine, viennoiserie",
    "desserts and sweets": "biscuit, bonbon, brownie, cheesecake, clafoutis, compote, cookie, "
    "creme brulee, crepe, crumble, eclair, flan, fondant, gateau, gaufre, glace, ile flottante, "
    "macaron, madeleine, meringue, millefeuille, mousse, muffin, nougat, profiterole, riz au lait, "
    "roule, sable, salade de fruit, sorbet, tarte, tiramisu",
    "groceries": "beurre, cafe en grain, cafe moulu, cereale, confiture, farine, fromage, huile, "
    "kg, lait, lentille, levure, miel, moutarde, oeuf, persil, poivre, riz, sel, sucre, vinaigre, "
    "yaourt",
    OTHER_CATEGORY: "divers",
}


def build_default_lexicon(spark: SparkSession) -> DataFrame:
    """Return the default lexicon with one row per ``phrase`` and its ``category``."""
    phrase_map = F.create_map(
        *(F.lit(text) for entry in PHRASES_BY_CATEGORY.items() for text in entry)
    )
    categories = spark.range(1).select(
        F.explode(phrase_map).alias("category", "phrases")
    )
    return categories.select(
        F.explode(F.split("phrases", ", ")).alias("phrase"), "category"
    )
