"""Tests for the polarity signs that the general English lexicon assigns to synthetic sentences."""

from quotemill.operators import english, english_words
from quotemill.session import create_local_dataframe
from tests.support import day, rows

SENTENCES = {
    1: """
        We are winning and sales grew.
        The team delivered an outstanding quarter.
        Margins improved and cash flow strengthened.
        Customers love the redesigned app.
        It was a beautiful, peaceful morning.
        We exceeded our guidance again.
        The hotel staff were friendly and helpful.
        She excelled in every role.
        Demand rebounded faster than planned.
        This is the best meal I have had in years.
        Our balance sheet has never looked healthier.
        The launch was not bad.
        There were no problems during the migration.
        I would happily recommend this book.
        Subscriptions have grown steadily.
        We are thrilled with these achievements.
        The engine runs smoothly and reliably.
        A fascinating, thoughtful film.
        Shares soared on the news.
        Thank you for your generous welcome.
        Despite a slight delay, the concert was wonderful.
        He did not disappoint.""",
    -1: """
        We booked greater losses.
        This is an ugly, stupid, useless product.
        Revenue declined and margins eroded.
        We lost two of our largest customers.
        It was not a good year.
        The results weren't impressive.
        Orders plunged in the second half.
        The room was filthy and the waiter rude.
        We face several lawsuits.
        Supply disruptions hurt our output.
        The market shrank again.
        I regret buying this overpriced chair.
        Two crises hit us in one month.
        The outlook has worsened.
        Our software crashed repeatedly.
        The plot is dull and the acting dreadful.
        We missed our targets badly.
        Investors were misled.
        Sales lagged behind last year's.
        The service has not been reliable.
        I am deeply worried about the weaker economy.
        Nice packaging, but a terrible, dangerous toy.""",
    0: """
        Cost of goods sold rose.
        The meeting starts at nine.
        Interest expense was four million.
        Please turn to slide five.
        We won't comment on that.
        The software division is based in Leeds.
        A question concerning the agenda.
        Total liabilities are listed in the appendix.""",
}


def test_sentences_have_expected_polarity_sign(spark):
    expected = {
        line.strip(): sign
        for sign, lines in SENTENCES.items()
        for line in lines.strip().splitlines()
    }
    calls = [(text, day(0), call_id, text) for call_id, text in enumerate(expected)]
    calls = create_local_dataframe(
        spark, calls, "ticker string, event_date date, call_id long, text string"
    )
    scored_df = english.score_english(calls)
    assert len(expected) >= 50
    assert {
        text: (score > 0) - (score < 0)
        for text, score in rows(scored_df, "ticker", "sentiment_polarity")
    } == expected


def test_inflections_follow_part_of_speech_and_have_no_conflicting_signs():
    form_sign_pairs = {
        (form, polarity > 0) for form, (polarity, _) in english_words.iter_terms()
    }
    forms = dict(form_sign_pairs).keys()
    assert len(forms) == len(form_sign_pairs)
    assert {
        "losses",
        "weaker",
        "happier",
        "terribly",
        "tragically",
        "excelling",
        "worries",
        "grew",
    } <= forms
    assert not {"goods", "losss", "flatter", "greater", "growed"} & forms
