-- uses: winning_searches
SELECT * FROM winning_searches
