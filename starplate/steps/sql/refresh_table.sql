-- uses: expect_or_drop
SELECT * FROM expect_or_drop
