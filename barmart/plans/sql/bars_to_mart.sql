SELECT ('0x' || md5(ticker)[:15])::BIGINT AS ticker_key, * FROM {{stream_live_mart}}
