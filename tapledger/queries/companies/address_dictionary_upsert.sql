-- uses: winning_searches
SELECT src_adrs, bd_mng_no, pnu, hit_cnt FROM winning_searches
