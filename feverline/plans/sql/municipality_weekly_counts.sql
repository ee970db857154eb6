SELECT place AS municipality, week_end, cases FROM series WHERE extracts = 'all' AND grain = 'municipality'
