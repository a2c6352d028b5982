"""Seed lexicons and regex patterns of common abusive language, used by the toxicity labelling functions."""

# Lowercase words, grouped by abuse category.
LEXICONS = {
    "insults": """
        asshole assholes bastard bastards bitch bitches cretin cretins dimwit douchebag dumbass halfwit idiot idiots
        imbecile imbeciles jackass jerk jerks loser losers lowlife moron morons nitwit scum scumbag scumbags
    """,
    "contempt": """
        brainless despicable disgusting dumb idiotic moronic pathetic repulsive spineless stupid subhuman vermin vile
        worthless
    """,
    "profanity": """
        bullshit cunt dickhead fuck fucked fucker fuckers fucking goddamn motherfucker shit shithead shitty slut twat
        wanker whore
    """,
    "other_languages": """
        abschaum arschloch drecksau dummkopf hurensohn mistkerl schlampe trottel vollidiot wichser
        abruti connard connasse crétin enculé imbécile salaud salope
        cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo
    """,
}

# RE2 regular expressions, matched case-insensitively.
PATTERNS = {
    "personal_attack": r"\byou(?:'re| are) (?:such |so |just )?(?:an? )?(?:disgrace|fool|garbage|joke|useless)\b",
    "threat": r"\b(?:i|we)(?:'ll| will|'m going to| am going to| are going to) (?:beat|hurt|kill|shoot|stab) you\b",
    "goading": r"\b(?:drop dead|go to hell|kill yourself|nobody likes you|shut the \w+ up)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}
