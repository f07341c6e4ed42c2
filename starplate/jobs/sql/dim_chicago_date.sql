-- uses: dim_calendar
SELECT * EXCLUDE (week_year, day_of_week, in_chicago, in_dallas) FROM dim_calendar WHERE in_chicago
