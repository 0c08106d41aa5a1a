-- uses: responses_with_items
SELECT * FROM responses_with_items
