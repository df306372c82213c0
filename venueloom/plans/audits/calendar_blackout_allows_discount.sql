SELECT * FROM {{ coming_days }} WHERE is_blackout AND allow_bot_discount IS NOT FALSE
