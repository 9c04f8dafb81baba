-- uses: outreach_opening_text
select account_id, reason from outreach_opening_text
