-- Row hashes filled where the source sent none.
SELECT BATCH_ID, _RAW_LOAD_TS, UPDATED_AT,
       coalesce(_ROW_HASH, sha256(BATCH_ID || coalesce(BATCH_STATUS, '')
                                  || coalesce(strftime(UPDATED_AT, '%Y-%m-%d %H:%M:%S.%f'), ''))) AS _ROW_HASH_FILLED,
       _ROW_HASH IS NULL AS WAS_FILLED
FROM batch_master
