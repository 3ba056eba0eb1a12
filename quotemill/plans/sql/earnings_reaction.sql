SELECT scored.*, day.close AS close_on_event, day.next_1d_return, day.next_5d_return
FROM score_sentiment AS scored
LEFT JOIN daily_returns AS day ON day.ticker = scored.ticker AND day.date = scored.event_date
