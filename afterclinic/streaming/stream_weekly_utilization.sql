-- uses: weekly_adoption
SELECT * FROM weekly_adoption
