"""General-purpose English sentiment lexicon, grouped by part of speech and (polarity, subjectivity), with inflections.

Words that are usually neutral, such as "cost", "interest", "liability" or "goods", are excluded.
"""

from collections.abc import Iterator

ADJECTIVES = {
    (0.9, 0.9): """
        amazing astounding awesome breathtaking brilliant dazzling delightful ecstatic excellent exceptional
        exquisite extraordinary fabulous fantastic flawless glorious incredible magnificent marvellous marvelous
        masterful outstanding overjoyed perfect phenomenal sensational spectacular splendid stellar stunning superb
        terrific tremendous wonderful""",
    (0.75, 0.75): """
        admirable adorable beautiful best charming delicious elegant enthusiastic exemplary fascinating gorgeous
        grateful great happy heroic ideal impressive ingenious invaluable joyful lovely lucrative passionate
        prosperous proud remarkable successful superior talented thankful triumphant unbeatable unmatched upbeat
        vibrant victorious""",
    (0.55, 0.6): """
        attractive brave bright bullish buoyant cheerful clever comfortable compelling confident courteous creative
        desirable enjoyable favorable favorite favourable favourite fortunate friendly fruitful fun generous gentle
        glad good graceful handsome healthy helpful honest hopeful innovative insightful intelligent loyal lucky
        nice optimistic peaceful pleasant polite powerful promising rewarding robust seamless skilful skillful smart
        strong sweet tasty thoughtful trustworthy valuable vigorous wise worthwhile""",
    (0.4, 0.4): """
        accretive accurate advantageous affordable beneficial better calm capable clean competent constructive
        convenient dependable diligent disciplined durable effective efficient faithful fresh intuitive neat popular
        positive productive profitable prudent reliable resilient responsive safe smooth solid sturdy supportive
        sustainable thorough timely useful worthy""",
    (
        0.2,
        0.3,
    ): "acceptable adequate decent easy fair manageable okay reasonable satisfactory stable steady viable",
    (-0.2, 0.3): """
        cautious choppy flat hesitant imperfect limited mixed modest muted overdue slow soft subdued tepid unclear
        uneven""",
    (-0.4, 0.45): """
        awkward clumsy costly cumbersome deficient difficult dilutive doubtful dull erratic expensive fragile
        inaccurate inadequate inconsistent inconvenient incorrect ineffective inefficient insufficient lackluster
        mediocre messy negative nervous noisy obsolete outdated overpriced problematic risky shaky skeptical sluggish
        stagnant tedious tired tough uncertain uncomfortable uneasy unprofitable unstable unsustainable volatile
        vulnerable""",
    (
        -0.55,
        0.6,
    ): """
        adverse afraid anxious arrogant bearish broken careless dangerous defective dirty dissatisfied faulty flawed
        foolish gloomy greedy guilty harmful harsh hostile illegal inferior lazy lonely pessimistic poor rude selfish
        sick sloppy sorry stressful unfair unfavorable unfavourable unfortunate unhappy unhealthy unhelpful unlucky
        unpleasant unreliable unsafe unsatisfactory unsuccessful upset wasteful weak worrisome worse wrong""",
    (-0.75, 0.75): """
        absurd angry ashamed bad bankrupt bleak boring brutal chaotic corrupt cruel desperate dire dishonest filthy
        fraudulent grim hopeless incompetent insolvent lousy miserable nasty negligent offensive painful pointless
        reckless ridiculous rotten sad severe shameful shoddy stupid toxic ugly unacceptable unusable useless
        worthless""",
    (-0.9, 0.9): """
        abysmal appalling atrocious awful calamitous catastrophic despicable disastrous disgraceful dismal dreadful
        evil furious hideous horrendous horrible horrific intolerable outrageous pathetic ruinous terrible tragic
        unbearable vile worst""",
}
VERBS = {
    (0.9, 0.9): "adore delight thrill",
    (
        0.75,
        0.75,
    ): "admire celebrate cherish excel excite flourish impress inspire love prosper soar thrive triumph",
    (
        0.55,
        0.6,
    ): "applaud appreciate commend congratulate encourage enjoy outperform praise reassure recommend succeed",
    (0.4, 0.4): """
        accomplish achieve benefit boost enhance enrich exceed improve outpace overcome rebound satisfy strengthen
        surpass win""",
    (0.2, 0.3): "accelerate expand gain grow recover resolve stabilize upgrade",
    (-0.2, 0.3): "decelerate delay lag postpone slow soften",
    (-0.4, 0.45): """
        cancel challenge complain confuse decline dilute disrupt downgrade dwindle erode falter hamper hinder impair
        lose miss reject shrink stagnate stall strain underperform""",
    (
        -0.55,
        0.6,
    ): """
        annoy blame criticize damage deteriorate discourage dislike fail fear harm hurt irritate jeopardize mislead
        regret slump struggle stumble suffer threaten tumble undermine waste weaken worry worsen""",
    (-0.75, 0.75): """
        alarm betray cheat collapse crash cripple deceive depress destroy disappoint dread embarrass frustrate
        mismanage plummet plunge ruin""",
    (-0.9, 0.9): "despise detest devastate disgust hate horrify loathe terrify",
}
NOUNS = {
    (
        0.75,
        0.75,
    ): "breakthrough brilliance enthusiasm excellence excitement happiness joy masterpiece success victory",
    (
        0.55,
        0.6,
    ): "accomplishment beauty confidence gratitude kindness optimism pleasure pride prosperity winner",
    (
        0.4,
        0.4,
    ): "achievement advantage improvement milestone progress resilience satisfaction strength tailwind",
    (0.2, 0.3): "growth opportunity recovery stability upside upturn",
    (-0.2, 0.3): "caution downside drawback softness",
    (-0.4, 0.45): """
        burden complaint concern confusion deficit difficulty disruption error headwind impairment loss mistake
        obstacle outage pressure problem shortage shortfall slowdown uncertainty""",
    (
        -0.55,
        0.6,
    ): """
        anxiety breach defect deterioration downturn failure flaw lawsuit layoff pain setback trouble weakness""",
    (
        -0.75,
        0.75,
    ): "anger bankruptcy chaos crisis despair disappointment fraud frustration mess misery panic scandal",
    (
        -0.9,
        0.9,
    ): "catastrophe debacle disaster disgrace fiasco horror nightmare tragedy",
}
# Participles listed separately because other forms of the verb can be neutral: "please hold", "concerning the agenda".
PARTICIPLES = {
    (0.55, 0.6): "pleased pleasing relieved",
    (-0.4, 0.45): "concerned troubled troubling",
}

INTENSIFIERS = {
    0.5: "fewer marginally mildly minor slight slightly smaller",
    0.75: "fairly moderately rather relatively somewhat",
    1.25: "bigger greater larger much particularly quite really significant significantly so too truly very",
    1.6: """
        absolutely completely deeply exceptionally extremely highly huge incredibly massive totally unusually
        utterly""",
}
NEGATORS = "barely cannot hardly neither never no nobody none nor not nothing rarely scarcely seldom without"

# Inflection special cases: adjectives with -er/-est or without -ly, consonant-doubling verbs, and irregular forms.
_GRADABLE_ADJECTIVES = frozenset("""
    angry bleak brave bright calm clever dirty dull easy fresh friendly gloomy happy harsh healthy lazy lovely lucky
    messy nasty nice noisy poor risky rude safe shaky slow smart smooth soft strong sturdy sweet tasty tough ugly
    weak wise""".split())
_WITHOUT_ADVERB = frozenset("""
    afraid bankrupt best better broken difficult dull favorite favourite fun good lackluster mediocre okay overdue
    stellar upbeat upset volatile worse worst worthwhile""".split())
_DOUBLED_CONSONANT_WORDS = frozenset({"excel", "lag"})
_IRREGULAR_FORMS = {
    "crisis": "crises",
    "great": "greatest",
    "grow": "grows grew grown growing",
    "hurt": "hurts hurting",
    "lose": "loses lost losing",
    "mislead": "misleads misled misleading",
    "overcome": "overcomes overcame overcoming",
    "sad": "sadder saddest sadly",
    "shrink": "shrinks shrank shrunk shrinking",
    # "won" is omitted because it would also match the first half of "won't".
    "win": "wins winning",
}


def iter_terms() -> Iterator[tuple[str, tuple[float, float]]]:
    """Yield each lexicon word and its inflected forms with their (polarity, subjectivity) scores."""
    for lexicon, inflect in (
        (ADJECTIVES, _inflect_adjective),
        (VERBS, _inflect_verb),
        (NOUNS, _inflect_noun),
        (PARTICIPLES, lambda _: []),
    ):
        for scores, words in lexicon.items():
            for word in words.split():
                forms = (
                    _IRREGULAR_FORMS[word].split()
                    if word in _IRREGULAR_FORMS
                    else inflect(word)
                )
                yield from ((form, scores) for form in (word, *forms))


def _add_suffix(word: str, suffix: str) -> str:
    if word.endswith("y") and word[-2] not in "aeiou" and suffix != "ing":
        return f"{word[:-1]}i{'es' if suffix == 's' else suffix}"
    if suffix == "s":
        return f"{word}es" if word.endswith(("s", "sh", "ch", "x")) else f"{word}s"
    if suffix == "ly":
        return (
            f"{word[:-1]}y"
            if word.endswith(("ble", "tle"))
            else f"{word}{'al' * word.endswith('ic')}ly"
        )
    return (
        word + word[-1] + suffix
        if word in _DOUBLED_CONSONANT_WORDS
        else word.removesuffix("e") + suffix
    )


def _inflect_adjective(word: str) -> list[str]:
    has_adverb = word not in _WITHOUT_ADVERB and not word.endswith(("ly", "ed"))
    return [
        _add_suffix(word, suffix)
        for suffix in ("ly",) * has_adverb
        + ("er", "est") * (word in _GRADABLE_ADJECTIVES)
    ]


def _inflect_verb(word: str) -> list[str]:
    return [_add_suffix(word, suffix) for suffix in ("s", "ed", "ing")]


def _inflect_noun(word: str) -> list[str]:
    return [_add_suffix(word, "s")]
